"""Batch jobs that combine operators and change stored data."""
