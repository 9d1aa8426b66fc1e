"""Line-level deduplication that removes boilerplate shared by many sites.

The number of distinct sites per line is estimated with a HyperLogLog sketch. Partial aggregation builds the sketches
within each task before merging them, so even a line on every page shuffles only one sketch per task. An exact
distinct count is computed only for lines whose estimate is too close to the threshold to be reliable.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    unhex,
)

from stockstrata.llm.corpus import stored, select_texts
from stockstrata.operators.joins import lookup_join

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold fall back to an exact count.
SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites and return ``(doc_id, text, n_lines, n_removed)``.

    ``site_col`` identifies each document's site; all null values count as one site. Text is split on line feeds, and
    lines are compared after trimming spaces, tabs and carriage returns. Blank lines are always kept, as are lines
    found on too few sites, however often they repeat. Null text stays null and has a line count of zero.

    With ``keep_first``, each line is retained in the document with the smallest ID that contains it, so a widely
    syndicated article is not removed entirely.
    """
    texts = select_texts(docs, site=col(site_col).cast("string"))
    return texts.join(
        find_boilerplate_lines(texts, min_sites, keep_first, sketch_bits),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        remove_lines("text", "removed").alias("text"),
        expr(r"bigint(coalesce(regexp_count(text, '\n') + 1, 0)) AS n_lines"),
        expr("bigint(coalesce(array_size(removed), 0)) AS n_removed"),
    )


def find_boilerplate_lines(
    texts: DataFrame,
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return the zero-based line numbers that ``remove_boilerplate`` would drop, as ``(doc_id, removed)``.

    ``texts (doc_id, text, site)`` must have one row per document. Documents with no lines to remove are omitted.
    """
    occurrences = stored(
        texts.selectExpr(
            "doc_id",
            "xxhash64(site) AS site",
            r"posexplode(split(text, '\n')) AS (line_no, line)",
        )
        .withColumn("line", btrim("line", lit(" \t\r")))
        .filter("line <> ''")
        .withColumn("line", unhex(md5("line")))
    )
    boilerplate = lookup_join(
        occurrences, find_frequent_lines(occurrences, min_sites, sketch_bits), ["line"]
    )
    if keep_first:
        boilerplate = boilerplate.filter("doc_id > first_doc_id")
    return boilerplate.groupBy("doc_id").agg(collect_list("line_no").alias("removed"))


def remove_lines(text_col: str, removed_col: str) -> Column:
    """Return ``text_col`` without the lines indexed by the array ``removed_col``, or unchanged if the array is null."""
    # Split once and use a set difference instead of per-line array lookups to keep the cost linear on long texts.
    kept_sql = f"transform(array_except(sequence(0, size(lines) - 1), {removed_col}), line_no -> lines[line_no])"
    cleaned_sql = rf"transform(array(split({text_col}, '\n')), lines -> array_join({kept_sql}, '\n'))[0]"
    return expr(f"IF({removed_col} IS NULL, {text_col}, {cleaned_sql})")


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Find the lines in ``occurrences (line, site, doc_id)`` that appear on at least ``min_sites`` sites.

    Returns ``(line, first_doc_id, n_sites, is_exact)``.
    """
    margin = math.ceil(
        min_sites * SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    approx_counts = stored(
        occurrences.groupBy("line")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
        )
        .filter(col("n_sites") >= min_sites - margin)
    )
    is_above_margin = col("n_sites") >= min_sites + margin
    exact_counts = (
        lookup_join(
            occurrences, approx_counts.filter(~is_above_margin), ["line"], "left_semi"
        )
        .groupBy("line")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            count_distinct("site").alias("n_sites"),
        )
        .filter(col("n_sites") >= min_sites)
        .withColumn("is_exact", lit(True))
    )
    return stored(
        approx_counts.filter(is_above_margin)
        .withColumn("is_exact", lit(False))
        .unionByName(exact_counts)
    )
