"""Array utilities shared by tasks: byte buffers, word tokenization, hashing and ragged arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**20

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class RaggedArray(NamedTuple):
    """Variable-length lists stored in a flat array: list ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def to_arrow(self) -> pa.ListArray:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def to_ragged_array(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert an Arrow list column to a ``RaggedArray``, treating nulls as empty lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return RaggedArray(
        column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def to_ragged_bytes(column: pa.Array) -> RaggedArray:
    """Convert a string or binary column to bytes, treating nulls as empty. The buffer ends in eight padding bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(
        np.concatenate([values, np.zeros(8, np.uint8)]), offsets - offsets[0]
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``block_bytes`` of ``text`` each, to bound the size of derived arrays."""
    for batch in batches:
        block_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())[
                :-1
            ]
            // block_bytes
        )
        starts = np.flatnonzero(is_run_start(block_ids))
        for start, end in zip(starts, [*starts[1:], len(block_ids)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list, given the list ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of ``data`` whose element ``i`` is the little-endian uint64 in bytes ``i`` to ``i + 7``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each slice of the byte array ``data``, which must end in eight padding bytes."""
    windows = sliding_uint64_view(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    if long_indices.size:
        chunk_counts = (lengths[long_indices] - 1) // 8
        slice_ids = np.repeat(long_indices, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        values = (
            windows[starts[slice_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(mix64(values) + offsets.astype(np.uint64)),
            lengths_to_offsets(chunk_counts)[:-1],
        )
    return mix64(hashes)


def find_words(
    texts: RaggedArray, is_word_byte: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word start offsets, and the word lengths. ``is_word_byte`` is a byte mask over ``texts``."""
    total_bytes = texts.offsets[-1]
    is_word_byte = is_word_byte[:total_bytes]
    continues_word = np.zeros(total_bytes + 1, bool)
    continues_word[1:total_bytes] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), ends - starts
