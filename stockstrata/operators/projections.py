"""A projection that avoids re-evaluating expensive expressions."""

from pyspark.sql import DataFrame


def with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add ``columns``, given as SQL expressions, evaluating each only once per row.

    Spark inlines a regular column's expression into every downstream filter on it. It can't inline the output of
    a generator, so the expressions are wrapped in one that emits exactly one row per input row.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")
