"""Predefined queries with default settings, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Each module has a matching ``*_sql`` module with a
reference implementation in plain DuckDB SQL, without grids, time slices or shards; the tests compare the two.
"""
