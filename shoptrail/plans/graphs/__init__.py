"""Jobs that analyze the page, product and account graphs derived from sessions."""
