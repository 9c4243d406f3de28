"""Named queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also
write files take an optional ``output_dir``, which defaults to a new directory in the shared workspace.
The ``*_sql`` modules define equivalent queries in DuckDB SQL, and the tests compare the results.
"""
