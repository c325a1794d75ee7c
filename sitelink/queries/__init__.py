"""Predefined queries over a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the Parquet tables
listed in ``sitelink.sources.tables``. Queries that write tables also take ``root``, the warehouse
directory; if it is omitted, they write to the scratch directory.

Each module ``x`` has a companion ``x_sql`` that defines the equivalent DuckDB SQL under the
query's uppercased name. This reference SQL favors clarity over performance, and the tests
compare the results of the two implementations.
"""
