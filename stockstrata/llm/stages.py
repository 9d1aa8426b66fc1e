"""Corpus pipeline stages. Each takes ``(spark, docs, data_dir)`` and returns the documents for the next stage.

Every stage preserves all columns of ``docs``, regardless of their names. It drops rows with a null ``doc_id``,
deduplicates by ``doc_id``, and returns an empty DataFrame for empty input.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, length, lit, struct, when

from stockstrata.llm.corpus import deduplicate_by_id
from stockstrata.llm.decontamination import find_contamination
from stockstrata.llm.line_dedup import find_boilerplate_lines, remove_lines
from stockstrata.llm.mixing import document_sizes, replicate_documents, plan_mix
from stockstrata.llm.near_dedup import group_near_duplicates
from stockstrata.llm.tables import read_table, training_labels
from stockstrata.llm.toxicity import train_toxicity
from stockstrata.operators.sequences import with_global_sequence_columns, sum_preceding
from stockstrata.sources.storage import Storage
from stockstrata.sources.workspace import temporary_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOXICITY_THRESHOLD = 0.5

# Source mix settings: round-robin weights, output size as a multiple of the corpus, and maximum copies per document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``docs`` and the corpus labels.

    Null text is scored as an empty string.
    """
    docs = deduplicate_by_id(docs)
    scores = train_toxicity(docs, training_labels(spark, data_dir)).score(docs)
    return _exclude_documents(docs, scores.filter(col("score") >= TOXICITY_THRESHOLD))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove each boilerplate line from all but the first document containing it, and update ``n_chars`` if present.

    Documents left with only whitespace are dropped. Documents that were already null or blank are kept unchanged.
    """
    docs = deduplicate_by_id(docs)
    boilerplate = find_boilerplate_lines(
        docs.selectExpr("doc_id", "text", "source AS site"), keep_first=True
    )
    is_unchanged = col("removed").isNull()
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(boilerplate, "doc_id", "left")
        .withColumn("text", remove_lines("row.text", "removed"))
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .select(when(is_unchanged, col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the document with the smallest ID in each near-duplicate cluster.

    Documents match if their five-word shingles have a Jaccard similarity of at least 0.8. Texts without words never
    match and are always kept.
    """
    docs = deduplicate_by_id(docs)
    return _exclude_documents(
        docs,
        group_near_duplicates(docs, shingle_words=5, similarity=0.8).filter("NOT kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, data_dir, "benchmark")).filter(
            "n_hit > 0"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the source mix, with one row per copy numbered by ``copy_no``. Texts without words are dropped."""
    docs = deduplicate_by_id(docs)
    return replicate_documents(docs, plan_source_mix(docs))


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Run ``plan_mix`` with ``SOURCE_WEIGHTS`` assigned round-robin to the sources, sorted by name with nulls last."""
    sizes = document_sizes(docs)
    sources = (
        sizes.select("source").distinct().selectExpr("*", "source IS NULL AS is_last")
    )
    ranked_sources = with_global_sequence_columns(
        sources, ["is_last", "source"], place=sum_preceding("1")
    )
    weight = lit(list(SOURCE_WEIGHTS))[col("place") % len(SOURCE_WEIGHTS)]
    return plan_mix(
        sizes,
        ranked_sources.select("source", weight.alias("weight")),
        MIX_BUDGET,
        MAX_COPIES,
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    resume: bool = False,
) -> DataFrame:
    """Run ``stages`` on the corpus documents. Each writes Parquet under ``output_dir`` for the next stage to read.

    Output is written to a staging directory and renamed only on success. With ``resume``, an interrupted run on the
    same corpus continues after its last completed stage. Any other existing stage output in ``output_dir`` raises
    ``FileExistsError`` before processing starts.
    """
    storage = Storage(spark, output_dir)
    paths = _stage_paths(stages, output_dir)
    completed_paths = [path for path in paths if storage.exists(path)]
    if completed_paths and not (
        resume and completed_paths == paths[: len(completed_paths)]
    ):
        raise FileExistsError(f"{completed_paths[-1]} is from an earlier run")
    docs = read_table(spark, data_dir, "documents")
    for (_, stage), path in zip(stages, paths):
        if path not in completed_paths:
            staging_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
            with temporary_steps(spark):
                stage(spark, docs, data_dir).write.parquet(staging_path)
            storage.rename(staging_path, path)
        docs = spark.read.parquet(path)
    return docs


def stage_yields(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Count the documents and characters remaining per source after each stage of a completed run.

    Returns ``(stage_no, stage, source, documents, characters)``, where stage 0 is the input. Use it to see where
    each source loses data. Counts include replicated copies, and null text contributes zero characters.
    """
    tables = [("input", read_table(spark, data_dir, "documents"))]
    tables += [
        (name, spark.read.parquet(path))
        for (name, _), path in zip(stages, _stage_paths(stages, output_dir))
    ]
    aggregates = count("*").alias("documents"), expr(
        "coalesce(sum(length(text)), 0) AS characters"
    )
    stage_stats = [
        docs.groupBy(
            lit(stage_no).alias("stage_no"), lit(name).alias("stage"), "source"
        ).agg(*aggregates)
        for stage_no, (name, docs) in enumerate(tables)
    ]
    return reduce(DataFrame.union, stage_stats)


def _stage_paths(stages: Sequence[tuple[str, Stage]], output_dir: str) -> list[str]:
    return [
        f"{output_dir}/{stage_no}-{name}"
        for stage_no, (name, _) in enumerate(stages, 1)
    ]


def _exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", struct("*").alias("row"))
    return rows.join(rejected_docs.select("doc_id"), "doc_id", "left_anti").select(
        "row.*"
    )
