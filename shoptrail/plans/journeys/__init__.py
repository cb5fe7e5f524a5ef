"""Customer journey reports: pages, searches, orders and payments."""
