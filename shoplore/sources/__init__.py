"""Data sources and storage: Parquet exports, the CSV raw zone and catalog tables."""
