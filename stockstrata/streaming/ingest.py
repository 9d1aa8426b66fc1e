"""Streaming ingestion of landed files into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockstrata.jobs.bronze import run_bronze
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.workspace import materialize
from stockstrata.streaming.batches import MicroBatch, start_stream


def start_bronze_ingest(
    lake: Lakehouse, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Run the Bronze job on each batch from ``LandingFolder.read_stream``, which emits each path once.

    The job skips paths already ingested into Bronze, so replaying a batch is idempotent.
    """

    def process_batch(batch: MicroBatch) -> None:
        # Materialize to avoid rereading the small files on every action, and because the batch's session disables AQE.
        batch_df = materialize(batch.rows, lake.spark)
        if not batch_df.isEmpty():
            run_bronze(lake, batch_df)

    return start_stream(lake, "landing_ingest", files_df, process_batch, every)
