"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter`` with its sink and checkpoint configured, so the caller only
sets a trigger and starts it. All jobs provide exactly-once delivery across restarts.
"""
