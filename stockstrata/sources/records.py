"""Build single-row DataFrames for job metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stockstrata.functions.times import time_literal


def single_row(spark: SparkSession, schema: str, **values: object) -> DataFrame:
    """Create a single-row, single-partition DataFrame of literals. Columns of ``schema`` without a value are null."""
    columns = []
    for field in StructType.fromDDL(schema):
        value = values.get(field.name)
        literal = time_literal(value) if isinstance(value, datetime) else lit(value)
        columns.append(literal.cast(field.dataType).alias(field.name))
    return spark.range(0, 1, numPartitions=1).select(*columns)
