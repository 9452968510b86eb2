"""Readers and writers: files, catalog tables, JDBC and message topics."""
