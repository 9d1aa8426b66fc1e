"""Benchmark decontamination using winnowing, implemented with built-in DataFrame functions only.

Each word n-gram is hashed, and the minimum hash in each sliding window is its fingerprint (Schleimer, Wilkerson
and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Identical windows have identical
fingerprints, so joining documents to the benchmark on fingerprint has no false negatives. Each candidate is then
expanded to full windows and verified by exact match.

Full document text is never shuffled. The benchmark can be any size because its fingerprints are broadcast as a
bounded-size bitmap that prefilters the scan. A window with no hash in the bitmap cannot share a fingerprint, so
only the remaining windows are fingerprinted and passed to a regular join.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    collect_set,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    translate,
    when,
)

from stockstrata.llm.corpus import (
    ngram_hash_sql,
    ngram_starts_sql,
    stored,
    materialize_with_metrics,
    select_texts,
)
from stockstrata.operators.joins import lookup_join

# Matches a word in ASCII-lowercased text: a run of anything but ASCII punctuation, spaces and control characters.
# Uses a positive character class because negating several ranges is many times slower on the JVM.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Maximum number of 64-bit rows in the bitmap.
_BITMAP_ROWS = 2**20
_BITMAP_ROW = f"shiftright(fingerprint, 6) & {_BITMAP_ROWS - 1}"
_BITMAP_BIT = "shiftleft(1L, int(fingerprint & 63))"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Find occurrences of windows from ``benchmark (item_id, text)`` in ``docs (doc_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns one row
    per document with ``n_words``, ``n_hit`` (number of matched words), ``spans`` (maximal runs of matched words,
    zero-based and end-exclusive) and ``item_ids`` (sorted ascending).

    Null text is treated as empty, and items with no words produce no windows. A duplicated item id contributes
    the windows of all its texts.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must be between 1 and window_words")
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window_words, gram_words),
        reaches=collect_set("reach"),
    )
    prefix_lengths = sorted(metrics["reaches"]) or [window_words]
    candidates = stored(
        _find_candidate_ngrams(
            select_texts(docs), windows, prefix_lengths, window_words, gram_words
        )
    )
    join_keys = ["fingerprint", "passage"]
    hits = stored(
        lookup_join(
            _expand_to_passages(_winnow(candidates), window_words),
            windows.select(*join_keys).distinct(),
            join_keys,
        )
    )
    matched_items = (
        hits.select("doc_id", "passage")
        .distinct()
        .join(windows, "passage")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        candidates.filter("context IS NULL")
        .join(_merge_hit_spans(hits).join(matched_items, "doc_id"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "bigint(n_words) AS n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def _tokenize() -> Column:
    text = coalesce("text", lit(""))
    # ``lower`` is much faster but also changes non-ASCII letters, so use it only for pure ASCII text.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translated
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return ``(item_id, passage, reach, fingerprint)``, fingerprinting the first ``reach`` words of each window.

    Documents are winnowed once per distinct prefix length (``reach``), so the prefix length of a short item is
    rounded down to a power of two to limit the number of passes.
    """
    length_sql = f"least(size(words), {window_words})"
    ngram_size_sql = f"least(reach, {gram_words})"
    return (
        benchmark.filter("item_id IS NOT NULL")
        .select("item_id", _tokenize())
        .filter("size(words) > 0")
        .selectExpr("*", f"explode(sequence(1, size(words) - {length_sql} + 1)) AS at")
        .selectExpr("item_id", f"slice(words, at, {length_sql}) AS words")
        .selectExpr(
            "*",
            f"IF(size(words) = {window_words}, size(words), shiftleft(1, length(bin(size(words))) - 1)) AS reach",
        )
        .selectExpr(
            "item_id",
            "array_join(words, ' ') AS passage",
            "reach",
            f"array_min(transform(sequence(1, reach - {ngram_size_sql} + 1), at -> xxhash64(slice(words, at, {ngram_size_sql}))))"
            " AS fingerprint",
        )
        .distinct()
    )


def _find_candidate_ngrams(
    texts: DataFrame,
    windows: DataFrame,
    prefix_lengths: list[int],
    window_words: int,
    gram_words: int,
) -> DataFrame:
    """Return the n-grams in ``texts`` that may match a benchmark fingerprint, for windows of ``width`` n-grams.

    ``at`` is the n-gram's word offset, and ``context`` holds the words of every window containing it, starting at
    offset ``first``. Each document also gets one row with a null ``context`` that carries its word count.
    """
    bitmap = windows.groupBy(expr(_BITMAP_ROW).alias("row")).agg(
        expr(f"bit_or({_BITMAP_BIT}) AS bits")
    )
    ngram_sizes = {length: min(length, gram_words) for length in prefix_lengths}
    pass_structs = [
        f"struct({length} AS reach, {length - ngram_size + 1} AS width, {ngram_starts_sql('words', ngram_size)} AS starts)"
        for length, ngram_size in ngram_sizes.items()
    ]
    hash_cases = [
        f"WHEN {length} THEN {ngram_hash_sql('words', ngram_size)}"
        for length, ngram_size in ngram_sizes.items()
    ]
    return (
        texts.select("doc_id", _tokenize())
        .selectExpr("*", f"inline_outer(array(NULL, {', '.join(pass_structs)}))")
        .selectExpr("*", "explode_outer(starts) AS at")
        .withColumn("fingerprint", expr(f"CASE reach {' '.join(hash_cases)} END"))
        .join(broadcast(bitmap), expr(f"row = ({_BITMAP_ROW})"), "left")
        .filter(f"reach IS NULL OR at IS NOT NULL AND (bits & {_BITMAP_BIT}) <> 0")
        .withColumn("first", expr("greatest(at - width + 1, 0)"))
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "reach",
            "width",
            "at",
            "first",
            f"slice(words, first + 1, at - first + {window_words}) AS context",
        )
    )


def _winnow(candidates: DataFrame) -> DataFrame:
    """Return one row per window whose leftmost minimum hash belongs to the candidate n-gram.

    ``shift`` is the window's word offset within ``context``.
    """
    hashes_sql = "transform(sequence(1, at - first + width), word -> xxhash64(slice(context, word, reach - width + 1)))"
    windows_sql = (
        "transform(sequence(1, at - first + 1), gram -> slice(grams, gram, width))"
    )
    return (
        candidates.filter("context IS NOT NULL")
        .withColumn("grams", expr(hashes_sql))
        .selectExpr("* EXCEPT (grams)", f"posexplode({windows_sql}) AS (shift, hashes)")
        .withColumn("fingerprint", array_min("hashes"))
        .filter("first + shift + array_position(hashes, fingerprint) - 1 = at")
    )


def _expand_to_passages(winnowed: DataFrame, window_words: int) -> DataFrame:
    """Return ``(doc_id, fingerprint, start, end, passage)`` for each item length that maps to a window's ``reach``."""
    max_length_sql = (
        f"IF(reach = {window_words}, reach, least(2 * reach, {window_words}) - 1)"
    )
    return (
        winnowed.selectExpr(
            "*", f"explode(sequence(reach, {max_length_sql})) AS length"
        )
        .filter("shift + length <= size(context)")
        .selectExpr(
            "doc_id",
            "fingerprint",
            "first + shift AS start",
            "first + shift + length AS end",
            "array_join(slice(context, shift + 1, length), ' ') AS passage",
        )
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits and return ``(doc_id, n_hit, spans)``."""
    preceding_window = "PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    starts_sql = "sort_array(collect_list(IF(start <= covered, NULL, start)))"
    ends_sql = "array_append(sort_array(collect_list(IF(start > covered, covered, NULL))), max(end))"
    return (
        hits.selectExpr(
            "doc_id", "start", "end", f"max(end) OVER ({preceding_window}) AS covered"
        )
        .groupBy("doc_id")
        .agg(
            expr("sum(greatest(end - greatest(start, covered), 0)) AS n_hit"),
            expr(
                f"cast(arrays_zip({starts_sql}, {ends_sql}) AS array<struct<start: int, end: int>>) AS spans"
            ),
        )
    )
