"""Readers and writers for the data lake zones."""
