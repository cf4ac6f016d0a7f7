"""Batch maintenance jobs for ingested tables.

Every job can be interrupted and rerun without losing or duplicating rows.
"""
