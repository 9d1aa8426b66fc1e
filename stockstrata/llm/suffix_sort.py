"""Task-local minimizer selection and suffix sorting."""

from collections.abc import Iterator

import numpy as np

from stockstrata.llm.arrays import RaggedArray, sliding_uint64_view, mix64, is_run_start

_POSITION_BATCH_SIZE = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchored_runs(
    texts: RaggedArray, window_bytes: int, lead_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group consecutive sliding windows of ``window_bytes`` in ``texts`` into runs that share an anchor.

    A window's lead is its minimizer: the substring of ``lead_bytes`` with the lowest hash, leftmost on ties. Its
    anchor is the position of that lead. The choice depends only on the window's contents, so equal windows have
    their anchors at the same offset. ``lead_bytes`` must be a multiple of 8.

    Yields arrays of each run's start position, window count, anchor and lead hash.
    """
    uint64_view = sliding_uint64_view(texts.values)
    n_candidates = window_bytes - lead_bytes + 1
    n_windows = texts.offsets[-1] - window_bytes + 1
    for batch_start in range(0, n_windows, _POSITION_BATCH_SIZE):
        batch_size = min(_POSITION_BATCH_SIZE, n_windows - batch_start)
        hashes = np.zeros(batch_size + n_candidates - 1, np.uint64)
        for offset in range(batch_start, batch_start + lead_bytes, 8):
            hashes += uint64_view[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
        # Pack the position into the low bits so the sliding minimum also gives the argmin.
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        is_new_run = is_run_start(minima)
        is_new_run[
            texts.offsets[
                slice(
                    *np.searchsorted(
                        texts.offsets, [batch_start, batch_start + batch_size]
                    )
                )
            ]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_new_run)
        anchors = (minima[starts] & _POSITION_MASK).astype(np.int64)
        text_ends = texts.offsets[
            np.searchsorted(texts.offsets, batch_start + starts, "right")
        ]
        lengths = np.minimum(
            np.diff(starts, append=batch_size),
            text_ends - window_bytes + 1 - batch_start - starts,
        )
        is_valid = lengths > 0
        yield batch_start + starts[is_valid], lengths[is_valid], batch_start + anchors[
            is_valid
        ], mix64(hashes[anchors[is_valid]])


def multikey_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Rank the suffixes of ``data`` at ``starts`` by counting how many are smaller in their first ``length`` bytes.

    Uses multikey quicksort (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings", 1997) on
    8-byte keys, partitioning all active groups at once. Each group, identified by its lowest rank, is split three
    ways around a pivot; suffixes equal to the pivot advance to their next key. ``length`` must be at least 8.
    """
    uint64_view = sliding_uint64_view(data)
    ranks = np.empty(len(starts), np.int64)
    pivots = np.empty(len(starts), np.uint64)
    # Each group's last element is its pivot, so permuting the input randomizes pivot selection.
    suffix_idx = np.random.default_rng(0).permutation(len(starts))
    group = np.zeros(len(starts), np.int64)
    depth = np.zeros(len(starts), np.int32)
    key = uint64_view[starts[suffix_idx]].byteswap()
    while suffix_idx.size:
        pivots[group] = key
        pivot = pivots[group]
        is_less, is_greater = key < pivot, key > pivot
        equal_idx = np.flatnonzero(key == pivot)
        n_less = np.bincount(group[is_less], minlength=len(starts))
        n_equal = np.bincount(group[equal_idx], minlength=len(starts))
        depth[equal_idx] += 8
        is_done = (depth[equal_idx] >= length) | (n_equal[group[equal_idx]] == 1)
        group += ~is_less * n_less[group] + is_greater * n_equal[group]
        done_idx = equal_idx[is_done]
        tied_idx = equal_idx[~is_done]
        # The final key overlaps the previous one to avoid reading past the comparison length.
        key[tied_idx] = uint64_view[
            starts[suffix_idx[tied_idx]] + np.minimum(depth[tied_idx], length - 8)
        ].byteswap()
        ranks[suffix_idx[done_idx]] = group[done_idx]
        is_active = np.ones(len(suffix_idx), bool)
        is_active[done_idx] = False
        suffix_idx = suffix_idx[is_active]
        group = group[is_active]
        depth = depth[is_active]
        key = key[is_active]
    return ranks
