"""Named queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job use a scratch lakehouse in the shared work directory and never modify the dataset.
Where a query can be expressed in SQL, a DuckDB reference statement is defined above it as ``<NAME>_SQL``,
and the tests check that the results match.
"""
