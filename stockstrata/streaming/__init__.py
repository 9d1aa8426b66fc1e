"""Structured Streaming jobs that incrementally update the tables of a ``Lakehouse``.

Each ``start_`` function returns a running query. By default it processes the available data and stops; with a trigger
interval in ``every``, such as ``"1 minute"``, it keeps running. A restarted query resumes from its checkpoint.

Late data is always accepted, so there are no watermarks. Deduplication state for the counts is kept in Spark's state
store. Per-product state is kept in the output tables, to which each batch appends only changed rows.
"""
