"""Ingest, route and store event streams in date-partitioned tables and databases with PySpark."""

__version__ = "0.1.0"
