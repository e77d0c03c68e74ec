"""Table readers and writers for Parquet, CSV, text exports and SQL databases."""
