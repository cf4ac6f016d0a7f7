"""Thresholds, forecasts and classifiers learned from the ingested data."""
