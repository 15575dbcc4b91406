"""Entry points that run each job and report on a data directory: ``query(spark, data_dir) -> DataFrame``.

Queries that write tables use a new namespace in the shared directory, so calls are isolated from each other.
Where the result can be expressed in SQL, the ``<QUERY>_SQL`` constant next to the query holds the DuckDB
equivalent, without audit columns. The tests compare the two results.
"""
