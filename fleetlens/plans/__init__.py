"""Runnable queries and jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the Parquet tables ``trip_records``,
``trip_messages`` and ``trip_export_lines``.  Where a result can be stated in
SQL, the module carries that SQL (DuckDB dialect, tables as views under their
names) as a constant next to the query, named for what it computes.
"""
