"""Readers and writers for raw feeds, files and databases."""
