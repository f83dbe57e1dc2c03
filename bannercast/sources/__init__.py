"""Input table schemas and readers for Parquet, JDBC and CSV."""
