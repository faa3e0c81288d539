"""End-to-end entry points: ``query(spark, data_dir)`` computes a result from the raw feeds.

A query that takes a ``target`` writes its tables to that directory and returns the data read back
from it; rerunning the query overwrites them. Without a target, it uses a new subdirectory of the
session's shared scratch directory, which exists until the application ends.

The run date defaults to today, and every query that validates lines accepts ``rules``.

The ``sql`` directory holds a DuckDB SQL reference for each query, which the tests compare against.
"""
