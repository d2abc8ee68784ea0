"""Declared schemas, table readers, stored tables and JSON reports."""
