"""Inventory business logic, implemented as DataFrame transformations that don't write to any table.

Some eagerly sample their input for hot keys or materialize an intermediate result in the shared directory.
"""
