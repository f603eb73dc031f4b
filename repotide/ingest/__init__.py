"""Jobs that load landed data into the raw tables."""
