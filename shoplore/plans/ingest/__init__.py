"""Ingestion of raw exports into typed silver tables, with data quality checks."""
