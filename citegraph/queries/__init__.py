"""Predefined queries over a directory of flat tables, each a function of ``(spark, data_dir)``.

The directory contains one ``<name>.parquet`` per table; the README lists the tables. Queries write
intermediate files to new directories under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` that defines the same results in plain DuckDB SQL. These
short, slow reference implementations share no code with the Spark jobs, and the tests compare the two.
"""
