"""Composite jobs that write tables: batch layers and incremental merges."""
