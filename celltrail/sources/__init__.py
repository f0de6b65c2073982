"""Feed sources: Parquet directories, catalog tables, remote databases and CSV exports."""
