"""Readers and writers for input tables, raw source files, reports and stored tables."""
