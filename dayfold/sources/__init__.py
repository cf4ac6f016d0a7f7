"""Data sources for Kafka topics, files, databases and the catalog, always read with an explicit schema."""
