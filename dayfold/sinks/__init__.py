"""Sinks for files, databases, exports and the console."""
