"""Parquet I/O: sharded extracts, schema drift handling, output folders and versioning."""
