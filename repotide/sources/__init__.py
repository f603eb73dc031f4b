"""Data sources and sinks: landed responses, stored tables and the catalog."""
