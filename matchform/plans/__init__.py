"""Named queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job run it with a
new scratch directory as its output. The ``*_sql`` modules define equivalent queries in DuckDB SQL, and the
tests compare the results.
"""
