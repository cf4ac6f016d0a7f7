"""Batch reports on sensors, the allowlist and ingestion health."""
