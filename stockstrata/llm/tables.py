"""Corpus table readers. A corpus is a directory with one ``<name>.parquet`` file or directory per table.

``documents``   doc_id, text, source and any additional columns
``labels``      doc_id and toxic (0 or 1), for a subset of the documents
``benchmark``   item_id and text of the test items that must be excluded from training data
``embeddings``  vec_id and embedding, a numeric array
``pages``       page_id, url and html of fetched web pages
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stockstrata.sources.dataset import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
