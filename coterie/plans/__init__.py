"""Named analyses over a directory of input tables.

Every public function in this package takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_sql``
module next to an analysis module provides equivalent DuckDB SQL queries, used as a reference in tests.
"""
