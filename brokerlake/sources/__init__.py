"""Readers and writers: explicit schemas, stored tables, JSON pages and CSV lookups."""
