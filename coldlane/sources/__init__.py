"""Data sources and storage: input tables, CSV exports and Parquet table stores."""
