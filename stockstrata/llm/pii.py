"""PII detection using bootstrapped contextual extraction.

The seeds are identifiers that pass format validation, plus any supplied examples. The words around an identifier
yield lexical patterns, such as ``call me on <number>``. Patterns and distinct identifiers (*instances*) form a
bipartite graph, and scoring alternates between its two sides, as in Agichtein and Gravano, "Snowball: Extracting
Relations from Large Plain-Text Collections", 2000. A pattern's confidence measures how well its instances agree on a
PII kind, and an unlabelled instance inherits its kind from the high-confidence patterns it matches. This can detect,
for example, a phone number without a country code, and then learn the other patterns in which it occurs.

Detection scans the texts once and never shuffles them, and the graph is not collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    expr,
    lit,
    lower,
    sort_array,
    struct,
)

from stockstrata.llm.arrays import iter_blocks
from stockstrata.llm.corpus import stored, materialize_with_metrics, select_texts
from stockstrata.llm.identifiers import (
    PII_KINDS,
    NOT_PII,
    PREFILTER_PATTERN,
    extract_mentions,
    extract_context_patterns,
)
from stockstrata.operators.joins import lookup_join

_MENTIONS_TYPE = "array<struct<start: int, end: int, kind: string, instance: string, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for pattern bootstrapping.

    A pattern's support for a kind is the sum of the scores of its instances of that kind. Its confidence is that
    support divided by its instance count plus one for smoothing, with each unlabelled instance counting as
    ``unknown_weight``. A pattern must reach both ``min_confidence`` and ``min_support`` to discover new instances.
    Keep ``iterations`` low to limit semantic drift.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_support: float = 3.0
    unknown_weight: float = 0.5


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    examples: DataFrame | None = None,
) -> DataFrame:
    """Detect PII in ``docs (doc_id, text)`` and return ``(doc_id, spans)`` for each document.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind``, a ``confidence``, and
    ``is_seed``, which is true if it passed format validation. Spans are sorted by start, then in ``PII_KINDS`` order,
    and may overlap. Every occurrence of a discovered identifier is marked. Values that fail validation, such as a card
    number with a wrong check digit, count as negative evidence for their patterns and are never discovered. Null or
    empty text has no spans.

    ``examples (instance, kind)`` supplies additional seeds of any kind, such as known customer numbers.
    """
    doc_mentions = stored(
        select_texts(docs).mapInArrow(
            _scan_mentions, f"doc_id bigint, mentions {_MENTIONS_TYPE}"
        )
    )
    mentions = doc_mentions.selectExpr("doc_id", "inline(mentions)")
    seeds = mentions.filter(col("kind").isin(*PII_KINDS)).withColumns(
        {"confidence": lit(1.0), "is_seed": lit(True)}
    )
    unlabelled = mentions.filter("kind IS NULL").drop("kind")
    scores = score_instances(mentions, config, examples)
    discovered = lookup_join(
        unlabelled, scores.filter(col("kind") != NOT_PII), ["instance"]
    )
    span = struct("start", "end", "kind", "confidence", "is_seed").alias("span")
    kind_order = array_position(lit(list(PII_KINDS)), col("kind"))
    spans = (
        seeds.unionByName(discovered.withColumn("is_seed", lit(False)))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", kind_order, span)))["span"].alias(
                "spans"
            )
        )
    )
    return doc_mentions.join(spans, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def score_instances(
    mentions: DataFrame, config: BootstrapConfig, examples: DataFrame | None = None
) -> DataFrame:
    """Return ``(instance, kind, confidence)`` for the seeds and the instances in ``mentions`` discovered from them."""
    edges = stored(
        mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct()
    )
    seeds = mentions.select("instance", "kind")
    if examples is not None:
        seeds = seeds.union(examples.select(lower("instance"), "kind"))
    seeds = (
        seeds.dropna()
        .groupBy("instance")
        .agg(F.max("kind").alias("kind"), lit(1.0).alias("confidence"))
    )
    seeds, metrics = materialize_with_metrics(seeds, instances=count("*"))
    scores = seeds
    for _ in range(config.iterations):
        # A mention's patterns share words and are not independent evidence, so use only the most confident one.
        discovered = (
            lookup_join(
                edges, _select_confident_patterns(edges, scores, config), ["pattern"]
            )
            .groupBy("instance")
            .agg(expr("max(struct(confidence, kind)) AS best"))
            .join(seeds, "instance", "left_anti")
            .select("instance", "best.kind", "best.confidence")
        )
        previous_metrics = metrics
        scores, metrics = materialize_with_metrics(
            seeds.union(discovered), instances=count("*")
        )
        if metrics == previous_metrics:
            break
    return scores


def redact(docs: DataFrame, pii_spans: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with each PII span replaced by its kind, e.g. ``[EMAIL]``. Null text stays null."""
    return (
        select_texts(docs)
        .join(pii_spans, "doc_id", "left")
        .mapInArrow(_redact_batches, "doc_id bigint, text string")
    )


def _select_confident_patterns(
    edges: DataFrame, scores: DataFrame, config: BootstrapConfig
) -> DataFrame:
    return stored(
        lookup_join(edges, scores, ["instance"], "left")
        .groupBy("pattern", "kind")
        # Decimal sums are order-independent, so results are deterministic for patterns exactly at a threshold.
        .agg(
            expr("sum(cast(confidence AS decimal(9, 8))) AS support"),
            count("*").alias("instances"),
        )
        .groupBy("pattern")
        .agg(
            expr("max(struct(support, kind)) AS best"),
            expr(
                f"sum(instances * nvl2(kind, 1, {config.unknown_weight}D)) + 1 AS evidence"
            ),
        )
        .filter(col("best.support") >= config.min_support)
        .selectExpr("pattern", "best.kind", "best.support / evidence AS confidence")
        .filter(col("confidence") >= config.min_confidence)
    )


def _scan_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "instance": pa.string(),
    }
    mentions_type = pa.list_(pa.struct({**fields, "patterns": pa.list_(pa.string())}))
    for block in iter_blocks(batches):
        mentions = [[] for _ in range(len(block))]
        for row in np.flatnonzero(
            pc.match_substring_regex(block["text"], PREFILTER_PATTERN).fill_null(False)
        ):
            text = block["text"][row].as_py()
            mentions[row] = [
                (
                    match.start,
                    match.end,
                    match.kind,
                    text[match.start : match.end].lower(),
                    extract_context_patterns(text, match),
                )
                for match in extract_mentions(text)
            ]
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "mentions": pa.array(mentions, mentions_type)}
        )


def _redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def redact_text(text: str, spans: list[dict]) -> str:
        parts, offset = [], 0
        for span in spans:
            if span["start"] >= offset:
                parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
            offset = max(offset, span["end"])
        return "".join([*parts, text[offset:]])

    for block in iter_blocks(batches):
        rows = zip(block["text"].to_pylist(), block["spans"].to_pylist())
        texts = [redact_text(text, spans) if spans else text for text, spans in rows]
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "text": pa.array(texts, pa.string())}
        )
