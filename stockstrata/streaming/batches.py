"""Exactly-once writes from micro-batches."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.tables import Table
from stockstrata.sources.workspace import temporary_steps

# Defaults that the deployment can override: keep state on disk and checkpoint it incrementally.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress reports costs an extra lookup per row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, a Python source would stop after replaying a batch instead of processing the remaining data.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}
# Long-running queries keep the state store loaded and use changelog checkpointing to reduce commit latency.
_LONG_RUNNING_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
# availableNow queries would replay the changelog on every start, so they checkpoint new RocksDB files instead.
# They also unload state on commit, since the next run can't reuse the executors' copy.
_AVAILABLE_NOW_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, Spark may replay the last batch with the same batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def bookmarks(self) -> dict[str, int]:
        """Bookmarks to commit with the batch's rows so that replays can be detected."""
        return {f"stream {self.stream_id}": self.number + 1}

    def is_new_to(self, table: Table) -> bool:
        return any(
            table.bookmark(source) < batch_count
            for source, batch_count in self.bookmarks.items()
        )


def start_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch of ``stream_df``, checkpointing under ``name`` in the lakehouse."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint resets both batch IDs and bookmarks.
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_steps(lake.spark):
            process_batch(MicroBatch(batch_df, stream_id, batch_id))

    for setting, value in _STREAM_SETTINGS.items():
        if lake.spark.conf.get(setting, None) is None:
            lake.spark.conf.set(setting, value)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer = writer.option("checkpointLocation", lake.checkpoint_folder(name))
    with _default_settings(
        lake.spark, _LONG_RUNNING_SETTINGS if every else _AVAILABLE_NOW_SETTINGS
    ):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session. A query retains the settings it starts with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
