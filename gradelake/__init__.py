"""Exam results on Spark: from raw CSV deliveries to a star schema and an early-warning model."""

__version__ = "0.1.0"
