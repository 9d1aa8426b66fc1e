"""Materialization of intermediate results in storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stockstrata.sources.storage import Storage

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockstrata-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/stockstrata/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created within this context.

    Intended for jobs that commit their results; DataFrames backed by these folders must not be used after exit.
    """
    created_folders = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            Storage(spark, folder).remove_folder(folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, using ``spark`` or the DataFrame's own session.

    This truncates the lineage, survives executor loss, and gives downstream steps column pruning and
    accurate size statistics.
    """
    folder = new_work_folder(rows.sparkSession, "step")
    if (temp_folders := _temporary_folders.get()) is not None:
        temp_folders.append(folder)
    rows.write.parquet(folder)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(folder)


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with the aggregate ``metrics``, collected in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get
