"""Landing folder auditing, pending file detection and data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    when,
)

from stockstrata.functions.file_names import timestamped_stem
from stockstrata.functions.numbers import has_fraction
from stockstrata.functions.times import hour_start
from stockstrata.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_for_batch,
    filter_by_key_bitmap,
)
from stockstrata.operators.sequences import with_sequence_columns, sum_preceding
from stockstrata.plans import feed
from stockstrata.plans.feed import WRITE_KEY
from stockstrata.plans.silver import with_seen_flag
from stockstrata.sources.workspace import materialize

_OUTCOMES = ("missing", "converted", "rejected")


def get_latest_writes(files: DataFrame) -> DataFrame:
    """Return ``(source_file, modified_time)`` for the latest write of each path."""
    return files.groupBy("source_file").agg(
        F.max("modified_time").alias("modified_time")
    )


def get_pending_writes(
    files: DataFrame, loaded_writes: DataFrame, reload_rewritten: bool = False
) -> DataFrame:
    """Return the latest writes that still need loading, given ``loaded_writes`` and their ``ingestion_time``.

    ``reason`` is ``new`` for an unknown path. With ``reload_rewritten`` it is ``rewritten`` for a path
    modified after its last load.
    """
    # A file with a future modification time must not be treated as rewritten on every run.
    loaded_time = F.max(greatest("ingestion_time", "modified_time")).alias(
        "loaded_time"
    )
    last_loads = (
        prefilter_for_batch(files, loaded_writes, ["source_file"])
        .groupBy("source_file")
        .agg(loaded_time)
    )
    is_pending = "loaded_time IS NULL" + (
        " OR modified_time > loaded_time" if reload_rewritten else ""
    )
    return (
        get_latest_writes(files)
        .join(last_loads, "source_file", "left")
        .filter(is_pending)
        .selectExpr(*WRITE_KEY, "IF(loaded_time IS NULL, 'new', 'rewritten') AS reason")
    )


def with_bodies(writes: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``body`` from ``files`` to distinct ``writes``, one row each. Only matching bodies are shuffled, once."""
    if fits_broadcast(writes):
        return feed.deduplicate_writes(files.join(writes, list(WRITE_KEY)))
    # Deduplicate first, because a shuffle join would send all duplicates of a write to one task.
    return feed.deduplicate_writes(filter_by_key_bitmap(files, writes, WRITE_KEY)).join(
        writes, list(WRITE_KEY)
    )


def inspect_writes(files: DataFrame) -> DataFrame:
    """Return the size, verdict and entry count of each write. ``body`` is retained only for invalid writes."""
    return feed.deduplicate_writes(
        feed.parse_documents(files).selectExpr(
            *WRITE_KEY,
            "bigint(octet_length(body)) AS size_bytes",
            "verdict",
            "bigint(coalesce(array_size(entries), 0)) AS entries",
            "IF(entries IS NULL, body, NULL) AS body",
        )
    )


def audit_writes(inspected_writes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Flag whether each inspected write is the latest for its path, and whether that path is already in Bronze."""
    loaded_paths = snapshots.select("source_file").distinct()
    path_status = with_seen_flag(
        get_latest_writes(inspected_writes).toDF("source_file", "last_write"),
        loaded_paths,
    )
    return lookup_join(inspected_writes, path_status, ["source_file"]).selectExpr(
        *WRITE_KEY,
        "size_bytes",
        "verdict",
        "entries",
        "modified_time = last_write AS is_latest",
        "is_seen AS already_loaded",
    )


def classify_conversions(files: DataFrame) -> DataFrame:
    """Count the numeric field values of all writes by conversion outcome: missing, converted or rejected.

    Each rejected value gets its own row, with its location and raw text in ``rejection``, so a single pass
    over the files produces both the counts and the quarantine records.
    """
    entries = feed.conform(
        feed.explode_entries(feed.parse_documents(feed.deduplicate_writes(files)))
    )
    field_structs = ", ".join(
        f"""named_struct('field_name', '{field}', 'value', sent.{field}, 'is_whole', {dtype == "bigint"},
                         'fits', {column} IS NOT NULL)"""
        for field, column, dtype in feed.NUMERIC_FIELDS
    )
    return (
        entries.selectExpr(*WRITE_KEY, "entry_no", f"inline(array({field_structs}))")
        .selectExpr(
            "*",
            "CASE WHEN value IS NULL THEN 'missing' WHEN fits THEN 'converted' ELSE 'rejected' END AS outcome",
        )
        .groupBy(
            "field_name",
            "outcome",
            (expr("fits AND is_whole") & has_fraction("value")).alias("is_truncated"),
            when(
                expr("outcome = 'rejected'"), struct(*WRITE_KEY, "entry_no", "value")
            ).alias("rejection"),
        )
        .agg(count("*").alias("entries"))
    )


def count_conversion_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``classify_conversions`` output to one row per numeric field, including fields with no entries."""
    field_names = ", ".join(f"'{field}'" for field, _, _ in feed.NUMERIC_FIELDS)
    all_fields = outcomes.sparkSession.sql(
        f"SELECT explode(array({field_names})) AS field_name"
    )
    return (
        outcomes.drop("rejection")
        .unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            *[
                expr(f"sum(IF(outcome = '{outcome}', entries, 0)) AS {outcome}")
                for outcome in _OUTCOMES
            ],
            expr("sum(IF(is_truncated, entries, 0)) AS truncated"),
        )
    )


def profile_field_types(files: DataFrame) -> DataFrame:
    """Profile the JSON types of top-level product fields, with occurrence counts and first and last seen times."""
    # The parser reads integers wider than 64 bits as decimals. Only types matter here, so truncate them.
    normalized_body = regexp_replace("body", r'("\s*:\s*-?\d{18})\d+', "$1")
    field_values = feed.explode_entries(
        feed.parse_documents(feed.deduplicate_writes(files), normalized_body)
    ).selectExpr(
        *WRITE_KEY,
        "explode(try_cast(entry AS map<string, variant>)) AS (field_name, value)",
    )
    json_type = """CASE left(coalesce(variant_type, 'VOID'), 4)
                       WHEN 'VOID' THEN 'null' WHEN 'BOOL' THEN 'boolean' WHEN 'STRI' THEN 'string'
                       WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' WHEN 'BIGI' THEN 'integer'
                       ELSE 'decimal' END AS json_type"""
    return (
        field_values.withColumn("variant_type", schema_of_variant("value"))
        .groupBy("field_name", expr(json_type), *WRITE_KEY)
        .count()
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("entries"),
            count("*").alias("writes"),
            F.min("modified_time").alias("first_seen"),
            F.max("modified_time").alias("last_seen"),
        )
    )


def find_duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Return writes that duplicate an earlier body, with the original delivery. Only SHA-256 digests are shuffled."""
    writes = materialize(
        files.selectExpr(*WRITE_KEY, "unhex(sha2(body, 256)) AS digest").distinct()
    )
    originals = (
        writes.groupBy("digest")
        .agg(
            expr("min(struct(modified_time, source_file)) AS original"),
            count("*").alias("writes"),
        )
        .filter("writes > 1")
    )
    return (
        lookup_join(writes, originals, ["digest"])
        .filter("struct(modified_time, source_file) <> original")
        .selectExpr(
            *WRITE_KEY,
            "original.source_file AS original_file",
            "original.modified_time AS original_time",
            "source_file = original.source_file AS same_path",
        )
    )


def assign_archive_paths(
    files: DataFrame, archived: DataFrame | None = None
) -> DataFrame:
    """Assign a unique timestamped ``archive_path`` to each write not yet in ``archived``.

    Writes to the same folder in the same second are numbered in time order, after those already archived.
    """
    stem = timestamped_stem("source_file", "modified_time").alias("stem")
    writes = files.select(
        *WRITE_KEY, expr("bigint(octet_length(body)) AS size_bytes"), stem
    ).distinct()
    if archived is None:
        writes = writes.withColumn("names_taken", lit(0))
    else:
        archived_counts = archived.groupBy(stem).agg(count("*").alias("names_taken"))
        unarchived = materialize(writes.join(archived, list(WRITE_KEY), "left_anti"))
        writes = lookup_join(unarchived, archived_counts, ["stem"], "left")
    order_by = ["modified_time", "source_file"]
    all_writes = files.select(*WRITE_KEY, stem)
    numbered = with_sequence_columns(
        writes, ["stem"], order_by, sample_from=all_writes, earlier=sum_preceding("1")
    )
    return numbered.selectExpr(
        "*", "coalesce(names_taken, 0) + earlier + 1 AS place"
    ).selectExpr(
        *WRITE_KEY,
        "stem || IF(place = 1, '', '_' || place) || '.json' AS archive_path",
        "size_bytes",
    )


def count_hourly_deliveries(files: DataFrame) -> DataFrame:
    """Return ``(start_time, files_written)`` per clock hour from the first write to the last, including empty hours."""
    writes = files.select(*WRITE_KEY, hour_start("modified_time").alias("start_time"))
    hour_spine = (
        writes.selectExpr(
            "min(start_time) AS first_hour", "max(start_time) AS last_hour"
        )
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(date(last_hour), date(first_hour)))) AS days",
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS hours")
        .selectExpr(
            "first_hour + make_dt_interval(days, hours) AS start_time", "last_hour"
        )
        .filter("start_time <= last_hour")
    )
    hourly_counts = (
        writes.distinct().groupBy("start_time").agg(count("*").alias("files_written"))
    )
    return (
        hour_spine.join(hourly_counts, "start_time", "left")
        .select("start_time", "files_written")
        .fillna(0)
    )
