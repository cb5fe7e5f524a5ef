"""Reports on the shop's categories and products."""
