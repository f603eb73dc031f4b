"""Warehouse layers built on the raw tables: staging views, marts, data tests and maintenance."""
