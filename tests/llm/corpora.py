"""Helpers for building small synthetic corpora and checking test results."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """id row kept score size weight copies copy_no count words spans start line lines removed site toxic
    digest leader payload refers_to n_hit n_removed a.b""".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate text of random words. Texts with different seeds have almost no words in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("bdgkmnprtaeioué", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[i] = generate_text((seed, i), 1)
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return make_df(spark, schema, rows)


def make_df(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_edge_cases(df: DataFrame) -> DataFrame:
    """Add a duplicate of each row, a copy with a null ID (the first column), and columns with conflicting names."""
    null_id_df = df.withColumn(df.columns[0], lit(None).cast("bigint"))
    clashing_columns = {
        name: lit("own") for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.union(df).union(null_id_df).withColumns(clashing_columns)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` (default: all non-key columns) into a dict keyed by the first column, which must be unique."""
    rows = (df.select(df.columns[0], *columns) if columns else df).collect()
    values_by_id = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def read_dataset_rows(data_dir, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
