"""Queries that run each operator with production settings on the full tables of a corpus directory; see ``tables``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, sha2

from stockstrata.llm import warc
from stockstrata.llm.corpus import stored, select_texts
from stockstrata.llm.decontamination import find_contamination
from stockstrata.llm.embedding_dedup import group_similar_vectors
from stockstrata.llm.identifiers import PII_KINDS
from stockstrata.llm.licenses import find_licenses
from stockstrata.llm.line_dedup import remove_boilerplate
from stockstrata.llm.near_dedup import group_near_duplicates
from stockstrata.llm.pii import find_personal_data
from stockstrata.llm.stages import TOXICITY_THRESHOLD, plan_source_mix
from stockstrata.llm.suffix_dedup import remove_repeated_passages
from stockstrata.llm.tables import is_held_out, read_table, training_labels
from stockstrata.llm.toxicity import train_toxicity
from stockstrata.operators.joins import lookup_join
from stockstrata.sources.workspace import new_work_folder


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses, and its notices as ``license:start:end`` in word offsets."""
    docs = read_table(spark, data_dir, "documents")
    notice_sql = "struct(start, concat_ws(':', license, start, end) AS text)"
    doc_licenses = (
        find_licenses(docs)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_notices"),
            expr("array_join(sort_array(collect_set(license)), ',') AS licenses"),
            expr(
                f"array_join(sort_array(collect_list({notice_sql})).text, ',') AS notices"
            ),
            F.max("containment").alias("best_containment"),
        )
    )
    doc_ids = select_texts(docs).select("doc_id")
    return doc_ids.join(doc_licenses, "doc_id", "left").fillna(
        {"n_notices": 0, "licenses": "", "notices": ""}
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching benchmark items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster at a cosine similarity of at least 0.9."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    plan = plan_source_mix(read_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


BOILERPLATE_REMOVAL_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), spread AS (
    SELECT bare, bare <> '' AND count(DISTINCT [source]) >= 5 AS is_boilerplate FROM lines GROUP BY bare
)
SELECT doc_id, IF(count(line) = 0, NULL,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '')) AS text,
    count(line) AS n_lines, count(line) FILTER (is_boilerplate) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN spread USING (bare) GROUP BY doc_id
"""


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in five or more sources."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing substrings of at least 50 bytes that appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's validated identifiers, and all its spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    pii_spans = find_personal_data(read_table(spark, data_dir, "documents"))
    return pii_spans.withColumn(
        "seeds", expr("filter(spans, span -> span.is_seed)")
    ).select(
        "doc_id",
        *[
            expr(
                f"bigint(size(filter(seeds, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_KINDS
        ],
        sha2(format_spans("seeds"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        expr("bigint(size(spans) - size(seeds)) AS n_discovered"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = train_toxicity(docs, training_labels(spark, data_dir)).score(docs)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, similarity=0.8
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise the archives and read back each page's record metadata.

    A revisit record reports the payload size and digest of the response it refers to.
    """
    work_dir = new_work_folder(spark, "archives")
    raw_archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{work_dir}/whole", min_revisit_bytes=0
    )
    records = warc.read_records(
        warc.read_index(warc.normalize_archives(raw_archives, f"{work_dir}/indexed"))
    )
    records = stored(
        records.withColumn("payload_bytes", length("payload").cast("bigint")).drop(
            "payload", "url"
        )
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS holder",
        "page_id AS holder_page_id",
        "payload_bytes",
        "payload_digest",
    )
    pages = records.selectExpr(
        "page_id", "record_type", "coalesce(refers_to, record_id) AS holder"
    )
    return lookup_join(pages, responses, ["holder"]).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "nullif(holder_page_id, page_id) AS refers_to",
    )
