"""Reports on an extract's data quality and the scores computed from it."""
