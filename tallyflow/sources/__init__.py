"""Readers and writers for files, catalog tables and JDBC, and parsers for the raw log tables."""
