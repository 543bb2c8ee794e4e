"""I/O for Parquet tables, input CSV files and the transactional store."""
