"""Column expressions.

Each function accepts column names or SQL expression strings and uses only built-in Spark functions.
"""
