"""Graph algorithms on edge tables with ``source`` and ``target`` columns.

Most functions take ``by``, the grouping columns that identify each graph when a table holds several.
These graphs are processed together, in the same Spark jobs.
"""
