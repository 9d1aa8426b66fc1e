"""License detection using MinHash LSH over overlapping windows, implemented with built-in DataFrame functions only.

Notices are bucketed by length. For each bucket, texts are split into windows that overlap by the length of its
longest notice, so every occurrence is fully contained in one window. A window's MinHash bands retrieve candidate
notices, which are verified by exact containment: the fraction of the notice's shingles present in the window.

Shingles that appear in no notice can only lower a window's similarity, so they are dropped before sketching. This
filters out nearly all of the corpus during the scan, and no text is shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    struct,
)

from stockstrata.llm.corpus import (
    ngram_hash_sql,
    ngram_hashes_sql,
    ngram_starts_sql,
    stored,
    select_texts,
)
from stockstrata.llm.license_notices import NOTICES, Notice

SHINGLE_WORDS = 3
HASHES_PER_BAND = 2

# Notices and their derived tables are broadcast, so cap their size. The limit far exceeds all public license text.
MAX_NOTICE_CHARACTERS = 20_000_000


def find_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_containment: float = 0.8,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Return ``(doc_id, license, start, end, containment)`` for each notice found in ``docs (doc_id, text)``.

    A window matches a notice if it contains at least ``min_containment`` of the notice's three-word shingles. LSH
    misses such a match with probability at most ``false_negative_rate``. Words are case-insensitive runs of letters
    and digits; ``start`` and ``end`` are zero-based, end-exclusive word offsets. When matches overlap, such as two
    versions of a license, only the best is reported. Null texts and texts under three words have no matches.
    """
    if not (0 < min_containment <= 1 and 0 < false_negative_rate < 1):
        raise ValueError("min_containment must be in (0, 1] and miss_chance in (0, 1)")
    if sum(len(notice.text) for notice in notices) > MAX_NOTICE_CHARACTERS:
        raise ValueError(
            f"the notices have more than {MAX_NOTICE_CHARACTERS} characters; scan for them in parts"
        )

    templates = stored(_build_templates(docs.sparkSession, notices))
    length_buckets = templates.groupBy("stride").agg(
        F.min(size("shingles")).alias("fewest_shingles")
    )
    max_bands_sql = band_count_sql("2 * stride", min_containment, false_negative_rate)
    template_bands = templates.join(length_buckets, "stride").select(
        "template", _explode_bands(max_bands_sql).alias("band")
    )
    candidates = (
        _build_candidate_windows(select_texts(docs), templates, length_buckets)
        .filter(size("shingles") / col("fewest_shingles") >= min_containment)
        .withColumn(
            "band",
            _explode_bands(
                band_count_sql("size(shingles)", min_containment, false_negative_rate)
            ),
        )
        .join(broadcast(template_bands), "band")
        .select("doc_id", "found", "template")
        .distinct()
    )
    matches = (
        candidates.join(broadcast(templates), "template")
        .withColumn(
            "shared",
            expr("filter(found, one -> array_contains(shingles, one.shingle))"),
        )
        .selectExpr(
            "doc_id",
            "license",
            "array_min(shared.at) AS start",
            f"array_max(shared.at) + {SHINGLE_WORDS} AS end",
            "size(array_distinct(shared.shingle)) AS n_shared",
            "n_shared / size(shingles) AS containment",
        )
        .filter(col("containment") >= min_containment)
    )
    return _resolve_overlapping_matches(matches)


def band_count_sql(
    shingle_count_sql: str, min_containment: float, false_negative_rate: float
) -> str:
    """Build SQL for the number of bands a window with the given shingle count needs to meet ``false_negative_rate``.

    If a window of ``s`` shingles contains a fraction ``c`` of a notice's ``n`` shingles, their Jaccard similarity is
    at least ``cn / (s + (1 - c)n)``. This is lowest for the bucket's shortest notice (``n = fewest_shingles``).
    """
    similarity_sql = f"{min_containment}D / ({shingle_count_sql} / fewest_shingles + {1 - min_containment}D)"
    return f"int(ceil({math.log(false_negative_rate)}D / ln(1 - power(least({similarity_sql}, 0.999), {HASHES_PER_BAND}))))"


def _explode_bands(n_bands_sql: str) -> Column:
    """Explode the first ``n_bands_sql`` MinHash band keys of ``shingles`` into rows."""
    min_hashes = [
        f"array_min(transform(shingles, one -> xxhash64(band, {row}, one)))"
        for row in range(HASHES_PER_BAND)
    ]
    return expr(
        f"explode(transform(sequence(1, {n_bands_sql}), band -> xxhash64(stride, band, {', '.join(min_hashes)})))"
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0).alias("words")


def _build_templates(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """Return each notice's distinct shingles and ``stride``, a power of two with headroom for 25% more words."""
    licenses, texts = (
        lit([notice[field] for notice in notices]).cast("array<string>")
        for field in range(2)
    )
    notices_df = spark.range(1).select(
        posexplode(arrays_zip(licenses.alias("license"), texts.alias("text")))
    )
    return (
        notices_df.selectExpr("pos AS template", "col.*")
        .select("template", "license", _tokenize())
        .withColumn("shingles", expr(ngram_hashes_sql("words", SHINGLE_WORDS)))
        .filter("size(shingles) > 0")
        .selectExpr(
            "template",
            "license",
            "shiftleft(1, int(ceil(log2(1.25 * size(shingles))))) AS stride",
            "array_distinct(shingles) AS shingles",
        )
    )


def _build_candidate_windows(
    texts: DataFrame, templates: DataFrame, length_buckets: DataFrame
) -> DataFrame:
    """Return the two-stride windows containing shingles from their length bucket, with those shingles and offsets."""
    vocabulary = templates.selectExpr(
        "stride", "explode(shingles) AS shingle"
    ).distinct()
    return (
        texts.select("doc_id", _tokenize())
        .selectExpr("*", f"explode({ngram_starts_sql('words', SHINGLE_WORDS)}) AS at")
        .selectExpr(
            "doc_id", "at", f"{ngram_hash_sql('words', SHINGLE_WORDS)} AS shingle"
        )
        .join(broadcast(vocabulary), "shingle")
        .repartition("doc_id")
        .selectExpr("*", "explode(array(at DIV stride - 1, at DIV stride)) AS window")
        .groupBy("doc_id", "stride", "window")
        .agg(
            collect_list(struct("at", "shingle")).alias("found"),
            collect_set("shingle").alias("shingles"),
        )
        .join(broadcast(length_buckets), "stride")
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the match with the highest containment in each overlapping group, breaking ties by longest notice."""
    window_spec_prefix = (
        "PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    best_match_sql = "max_by(struct(license, start, end, containment), struct(containment, n_shared, -start, -end, license))"
    return (
        matches.withColumn(
            "is_apart",
            expr(f"start >= max(end) OVER ({window_spec_prefix} 1 PRECEDING)"),
        )
        .withColumn(
            "run",
            expr("count_if(is_apart) OVER (PARTITION BY doc_id ORDER BY start, end)"),
        )
        .groupBy("doc_id", "run")
        .agg(expr(best_match_sql).alias("best"))
        .select("doc_id", "best.*")
    )
