"""Exact substring deduplication using a distributed suffix sort.

Suffixes are compared only on their first ``min_bytes``, but shuffling even those prefixes would cost fifty times
the corpus size. Instead, each run of consecutive suffixes that share an anchor is shuffled as one text *snippet*,
keyed by its *lead*: the minimizer at the anchor (see ``suffix_sort.anchored_runs``). Equal suffixes have equal leads.

1. Count leads by hash. A suffix with a unique lead cannot be a duplicate and is filtered out before sorting.
2. Range-partition the remaining snippets by lead, using sampled boundaries. Ties are also split to handle skew, so
   a lead found in a third of all documents is spread over many buckets.
3. Sort each bucket's suffixes with multikey quicksort. Among duplicates, keep only those with the lowest document id.
4. A bucket's first and last leads may continue in adjacent buckets, so deduplicate the remaining suffixes with
   those leads across bucket boundaries.

Hashing is only an optimization; every match is verified on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, octet_length

from stockstrata.llm.arrays import (
    RaggedArray,
    to_binary_array,
    to_ragged_bytes,
    iter_blocks,
    to_ragged_array,
    mix64,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
)
from stockstrata.llm.corpus import stored, select_texts
from stockstrata.llm.suffix_sort import anchored_runs, multikey_ranks
from stockstrata.operators.joins import lookup_join

SNIPPETS_PER_BUCKET = 8192

# Corpus bytes per hash group when counting leads.
_BYTES_PER_GROUP = 2**24
_BLOCK_BYTES = 2**22

# A run of suffixes within its document, packed into one bigint.
_RUN_DTYPE = np.dtype([("lead_at", "<u2"), ("suffixes", "<u2"), ("start", "<u4")])

# Runs batched into arrays by target group for the shuffle. The keys are truncated lead hashes.
_PARTITIONED_RUNS_SCHEMA = (
    "group bigint, keys array<int>, doc_ids array<bigint>, runs array<bigint>"
)

# A byte range in a document. Candidates carry their bytes in snippet; a null snippet marks the range for removal.
_SPAN_SCHEMA = "doc_id bigint, start int, end int, snippet binary, lead_at int"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_snippets: int = SNIPPETS_PER_BUCKET
) -> DataFrame:
    """Deduplicate passages in UTF-8 ``docs (doc_id, text)``, returning ``(doc_id, n_bytes, spans, kept)`` for each.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in a document with a lower id.
    Matching uses the original input, and repeats confined to one document are retained. ``spans`` holds the maximal
    removed ranges, end exclusive. ``kept`` is the remaining text, as binary because a span may end mid-character.

    Null text is treated as empty.
    """
    if not 8 <= min_bytes < 2**15:
        raise ValueError("min_bytes must be from 8 to 32767")
    suffixes = _Suffixes(min_bytes, max(min_bytes // 16 * 8, 8), bucket_snippets)
    texts = select_texts(docs)
    # Near-duplicates usually share a minimum key. Co-locating them lets most snippets be deduplicated locally.
    snippets = stored(
        texts.join(_find_runs_with_shared_anchors(texts, suffixes), "doc_id")
        .mapInArrow(
            suffixes.blank,
            "doc_id bigint, runs array<bigint>, least_key int, text binary",
        )
        .hint("rebalance", "least_key")
        .sortWithinPartitions("least_key")
        .mapInArrow(suffixes.cut, _SPAN_SCHEMA)
    )
    bucket_results = stored(
        snippets.filter("snippet IS NOT NULL")
        .withColumn("lead", expr(f"substring(snippet, lead_at + 1, {suffixes.lead})"))
        .repartitionByRange("lead", "snippet", "doc_id", "start")
        .sortWithinPartitions("lead", "snippet")
        .mapInArrow(suffixes.sort_buckets, _SPAN_SCHEMA)
    )
    boundary_candidates = bucket_results.filter("snippet IS NOT NULL")
    first_docs = stored(
        boundary_candidates.groupBy("snippet").agg(
            F.min("doc_id").alias("first_doc_id")
        )
    )
    boundary_duplicates = (
        lookup_join(boundary_candidates, first_docs, ["snippet"])
        .filter("doc_id > first_doc_id")
        .select(*bucket_results.columns)
    )
    removed_spans = (
        snippets.union(bucket_results)
        .filter("snippet IS NULL")
        .union(boundary_duplicates)
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"), collect_list("end").alias("ends"))
    )
    return texts.join(removed_spans, "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _find_runs_with_shared_anchors(
    texts: DataFrame, suffixes: "_Suffixes"
) -> DataFrame:
    """Return ``(doc_id, runs, least_key)`` for all runs that share a lead. May include false positives."""
    n_groups = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_GROUP + 1
    # Salts depend on row order, so sort to ensure a retried task partitions its runs the same way.
    return stored(
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(
            lambda batches: suffixes.deal_leads(batches, n_groups),
            _PARTITIONED_RUNS_SCHEMA,
        )
        .groupBy("group")
        .applyInArrow(
            lambda lead_group: _repartition_repeated_runs(lead_group, n_groups),
            _PARTITIONED_RUNS_SCHEMA,
        )
        .groupBy("group")
        .applyInArrow(
            _group_runs_by_document, "doc_id bigint, runs array<bigint>, least_key int"
        )
    )


@dataclass(frozen=True)
class _Suffixes:
    """Executor-side operations on suffixes, compared on their first ``span`` bytes, with leads of ``lead`` bytes."""

    span: int
    lead: int
    bucket_snippets: int

    def deal_leads(
        self, batches: Iterable[pa.RecordBatch], n_groups: int
    ) -> Iterator[pa.RecordBatch]:
        """Partition each block's runs by lead hash, yielding one row of arrays per group."""
        for block in iter_blocks(batches, _BLOCK_BYTES):
            texts = to_ragged_bytes(block["text"])
            if texts.lengths.max() < self.span:
                continue
            starts, counts, anchors, hashes = map(
                np.concatenate, zip(*anchored_runs(texts, self.span, self.lead))
            )
            doc_idx = np.searchsorted(texts.offsets, starts, "right") - 1
            doc_ids = block["doc_id"].to_numpy()[doc_idx]
            runs = np.rec.fromarrays(
                [anchors - starts, counts, starts - texts.offsets[doc_idx]], _RUN_DTYPE
            ).view(np.int64)
            # Salt hot leads. Two runs stay unsalted to match other blocks; the rest, if two or more, share a salted hash.
            order = np.argsort(hashes)
            is_repeat = ~is_run_start(hashes[order])
            is_excess = is_repeat & np.roll(is_repeat, 1)
            salted_idx = order[
                is_excess & (np.roll(is_excess, 1) | np.roll(is_excess, -1))
            ]
            hashes[salted_idx] = mix64(hashes[salted_idx] + doc_ids[:1].view(np.uint64))
            yield _partition_by_hash(
                hashes,
                n_groups,
                keys=hashes.astype(np.int32),
                doc_ids=doc_ids,
                runs=runs,
            )

    def blank(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Zero out the bytes outside each document's runs so they compress to almost nothing in the shuffle."""
        for block in iter_blocks(batches):
            texts, (doc_idx, starts, lengths, _) = to_ragged_bytes(
                block["text"]
            ), self._unpacked(block)
            masked_bytes = texts.values * _coverage_mask(
                texts, *_merge_intervals(doc_idx, starts, starts + lengths)
            )
            yield block.drop_columns("text").append_column(
                "text", to_binary_array(masked_bytes, texts.lengths)
            )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract a snippet for each run, resolving duplicates within each block before the shuffle."""
        for block in iter_blocks(batches, _BLOCK_BYTES):
            texts, (doc_idx, starts, lengths, lead_offsets) = to_ragged_bytes(
                block["text"]
            ), self._unpacked(block)
            snippets = _extract_slices(
                texts.values, texts.offsets[doc_idx] + starts, lengths
            )
            doc_ids = block["doc_id"].to_numpy()[doc_idx]
            yield from _resolve_exact_duplicates(
                _build_span_batch(
                    doc_ids, starts, starts + lengths, snippets, lead_offsets
                )
            )

    def sort_buckets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each bucket's removed spans and unresolved boundary suffixes. Input must be sorted by lead."""
        for batch in batches:
            for offset in range(0, len(batch), self.bucket_snippets):
                duplicates, bucket = _resolve_exact_duplicates(
                    batch.slice(offset, self.bucket_snippets)
                )
                yield duplicates
                yield from self._sort_bucket(bucket)

    def _unpacked(self, block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Unpack the block's runs into arrays of row index, snippet start, snippet length and lead offset."""
        packed = to_ragged_array(block["runs"])
        lead_offsets, suffix_counts, starts = (
            packed.values.view(_RUN_DTYPE)[name].astype(np.int64)
            for name in _RUN_DTYPE.names
        )
        return (
            parent_indices(packed.lengths),
            starts,
            suffix_counts + self.span - 1,
            lead_offsets,
        )

    def _sort_bucket(self, bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        snippets = to_ragged_bytes(bucket["snippet"])
        leads = bucket["lead"]
        counts = snippets.lengths - self.span + 1
        snippet_idx = parent_indices(counts)
        positions = concat_ranges(snippets.offsets[:-1], counts)
        doc_ids = bucket["doc_id"].to_numpy()[snippet_idx]
        starts = concat_ranges(bucket["start"].to_numpy(), counts)
        is_duplicate = _occurs_in_earlier_document(
            multikey_ranks(snippets.values, positions, self.span), doc_ids
        )
        yield _build_removed_spans(
            doc_ids[is_duplicate],
            starts[is_duplicate],
            starts[is_duplicate] + self.span,
        )

        at_boundary = pc.is_in(leads, leads.take([0, len(leads) - 1])).to_numpy(
            zero_copy_only=False
        )
        unresolved = np.flatnonzero(at_boundary[snippet_idx] & ~is_duplicate)
        substrings = _extract_slices(
            snippets.values, positions[unresolved], np.full(len(unresolved), self.span)
        )
        yield _build_span_batch(
            doc_ids[unresolved],
            starts[unresolved],
            starts[unresolved] + self.span,
            substrings,
        )


def _partition_by_hash(
    hashes: np.ndarray, n_groups: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition ``columns`` by ``hashes``, returning one row of lists per non-empty group."""
    group_ids = ((hashes >> 32) % n_groups).astype(np.min_scalar_type(n_groups))
    order = np.argsort(group_ids, kind="stable")
    offsets = np.append(np.flatnonzero(is_run_start(group_ids[order])), len(order))
    list_columns = {
        name: RaggedArray(values[order], offsets).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"group": group_ids[order[offsets[:-1]]].astype(np.int64), **list_columns}
    )


def _sort_runs(group: pa.Table, by: str) -> tuple[np.ndarray, ...]:
    columns = {
        name: to_ragged_array(group[name]).values
        for name in ("keys", "doc_ids", "runs")
    }
    order = np.argsort(columns[by])
    return tuple(values[order] for values in columns.values())


def _repartition_repeated_runs(group: pa.Table, n_groups: int) -> pa.Table:
    """Filter a lead group to runs with repeated keys and repartition them by document id."""
    keys, doc_ids, runs = _sort_runs(group, by="keys")
    is_repeat = ~is_run_start(keys)
    keys, doc_ids, runs = (
        values[is_repeat | np.roll(is_repeat, -1)] for values in (keys, doc_ids, runs)
    )
    return pa.table(
        _partition_by_hash(
            mix64(doc_ids.view(np.uint64)),
            n_groups,
            keys=keys,
            doc_ids=doc_ids,
            runs=runs,
        )
    )


def _group_runs_by_document(group: pa.Table) -> pa.Table:
    keys, doc_ids, runs = _sort_runs(group, by="doc_ids")
    doc_starts = np.flatnonzero(is_run_start(doc_ids))
    runs = RaggedArray(runs, np.append(doc_starts, len(runs))).to_arrow()
    return pa.table(
        {
            "doc_id": doc_ids[doc_starts],
            "runs": runs,
            "least_key": np.minimum.reduceat(keys, doc_starts),
        }
    )


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = lengths.max(initial=1)
    padded = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    return to_binary_array(padded[np.arange(max_length) < lengths[:, None]], lengths)


def _build_span_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    snippets: pa.Array,
    lead_offsets: np.ndarray | int = 0,
) -> pa.RecordBatch:
    starts, ends, lead_offsets = (
        values.astype(np.int32)
        for values in np.broadcast_arrays(starts, ends, lead_offsets)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts,
            "end": ends,
            "snippet": snippets,
            "lead_at": lead_offsets,
        }
    )


def _resolve_exact_duplicates(
    spans: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split ``spans`` into removed spans, whose snippet occurs in an earlier document, and remaining candidates."""
    codes = spans["snippet"].dictionary_encode().indices.to_numpy()
    is_duplicate = _occurs_in_earlier_document(codes, spans["doc_id"].to_numpy())
    duplicates = (
        spans[name].to_numpy()[is_duplicate] for name in ("doc_id", "start", "end")
    )
    return _build_removed_spans(*duplicates), spans.filter(~is_duplicate)


def _occurs_in_earlier_document(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag elements whose code also occurs with a lower document id. Codes must be less than ``len(codes)``."""
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _build_removed_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    unique_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    doc_idx, starts, ends = _merge_intervals(doc_idx, starts, ends)
    return _build_span_batch(
        unique_ids[doc_idx], starts, ends, pa.nulls(len(doc_idx), pa.binary())
    )


def _merge_intervals(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted union of each document's intervals. Starts and ends need not be paired within a document."""
    starts = np.sort(doc_idx << 32 | starts)
    ends = np.sort(doc_idx << 32 | ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new_interval] >> 32,
        starts[is_new_interval] & 0xFFFFFFFF,
        ends[np.roll(is_new_interval, -1)] & 0xFFFFFFFF,
    )


def _coverage_mask(
    texts: RaggedArray, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes in ``texts`` covered by the intervals, which must come from ``_merge_intervals``."""
    boundaries = np.column_stack([starts, ends]) + texts.offsets[doc_idx, None]
    lengths = np.diff(boundaries.ravel(), prepend=0, append=len(texts.values))
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts = to_ragged_bytes(block["text"])
        starts = to_ragged_array(block["starts"])
        ends = to_ragged_array(block["ends"])
        doc_idx, starts, ends = _merge_intervals(
            parent_indices(starts.lengths), starts.values, ends.values
        )
        retained_bytes = texts.values[~_coverage_mask(texts, doc_idx, starts, ends)]
        offsets = np.searchsorted(doc_idx, np.arange(len(block) + 1))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": texts.lengths,
                "spans": pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
                "kept": to_binary_array(
                    retained_bytes,
                    texts.lengths - np.diff(lengths_to_offsets(ends - starts)[offsets]),
                ),
            }
        )
