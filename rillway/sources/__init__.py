"""Readers and writers for files, catalog tables, databases and message broker records."""
