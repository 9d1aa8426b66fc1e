"""Batch jobs that maintain the ``Lakehouse`` tables. Each job is safe to rerun after a failure."""
