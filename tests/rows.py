"""Helpers for building test input rows."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockstrata.sources import dataset


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct_type = StructType.fromDDL(dataset.SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_snapshot(
    product_id: int | None,
    stock: int | None,
    on: float,
    file: str | None = None,
    **overrides,
) -> dict:
    """Build a Bronze row ingested on day ``on``. By default, the source file is named after that day."""
    return {
        "product_id": product_id,
        "stock": stock,
        "price": 1.0,
        "ingestion_time": day(on),
        "source_file": file or f"day_{on}.json",
        "entry_no": product_id or 0,
        **overrides,
    }


def snapshots(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "product_snapshots", rows)


def export(*products: dict | None) -> str:
    """Serialize products as a store's JSON export."""
    return json.dumps({"products": products, "total": len(products)}, indent=2)


def make_landed_files(spark: SparkSession, *files: tuple[str, float, str]) -> DataFrame:
    return make_df(
        spark,
        "landed_files",
        [(path, day(day_offset), body) for path, day_offset, body in files],
    )


def write_file(directory: Path, name: str, text: str) -> Path:
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return path


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().simpleString()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the SQL expressions in ``columns`` as sorted tuples, or as scalars if only one is given."""
    rows = [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
