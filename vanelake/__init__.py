"""Collect weather observations, stream them into partitioned tables and query them on Spark."""

__version__ = "0.1.0"
