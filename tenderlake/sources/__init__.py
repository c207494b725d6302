"""Readers and writers for tables, raw files, the object store and relational databases."""
