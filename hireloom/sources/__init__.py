"""Readers and writers for typed Parquet tables, CSV, XML feeds and the versioned warehouse."""
