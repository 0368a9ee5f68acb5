"""Column expressions for ids, dates and strings, using only built-in Spark functions (no Python UDFs)."""
