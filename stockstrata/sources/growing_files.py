"""A streaming data source that tails text files.

Spark's file stream reads each path only once. This source tracks file sizes as its offset, and each micro-batch reads
the appended bytes in splits. A line belongs to the split containing its newline, so a partial last line is not emitted
until it is complete. A file that has shrunk, for example after log rotation, is reread from the beginning.

Starting a Python worker for a partition costs far more than reading a few new lines, so small splits are packed into
one partition and read sequentially.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOOK_BACK_BYTES = 2**16


class GrowingFilesDataSource(DataSource):
    """Stream appended lines. Options: ``uri`` (a folder accessible to ``pyarrow.fs``), ``split_bytes``, ``cores``."""

    def schema(self) -> str:
        return "path string, position bigint, line binary"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _GrowingFilesReader(
            self.options["uri"],
            int(self.options["split_bytes"]),
            int(self.options["cores"]),
        )


@dataclass
class _FileSplit:
    path: str
    start: int
    end: int

    @property
    def weight(self) -> int:
        """Estimated read cost in bytes, including fixed overhead to open the file and find the first line's start."""
        return self.end - self.start + _LOOK_BACK_BYTES


@dataclass
class _GrowingFilesReader(DataSourceStreamReader):
    uri: str
    split_bytes: int
    cores: int

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        fs, root = FileSystem.from_uri(self.uri)
        file_infos = fs.get_file_info(
            FileSelector(root, allow_not_found=True, recursive=True)
        )
        sizes = sorted(
            (file.path[len(root) + 1 :], file.size)
            for file in file_infos
            if file.is_file
        )
        return {
            path: size
            for path, size in sizes
            if not any(name[0] in "._" for name in path.split("/"))
        }

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        resume_offsets = {
            path: size for path, size in start.items() if size <= end.get(path, 0)
        }
        splits = [
            _FileSplit(path, split_start, min(split_start + self.split_bytes, size))
            for path, size in end.items()
            for split_start in range(
                resume_offsets.get(path, 0), size, self.split_bytes
            )
        ]
        weight_per_core = math.ceil(sum(split.weight for split in splits) / self.cores)
        return [
            InputPartition(group)
            for group in _group_splits(splits, min(weight_per_core, self.split_bytes))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(self.uri)
        for split in partition.value:
            yield from _read_lines(fs, root, split)


def _group_splits(
    splits: list[_FileSplit], target_weight: int
) -> Iterator[list[_FileSplit]]:
    """Group consecutive splits, closing each group once it reaches ``target_weight``."""
    group, group_weight = [], 0
    for split in splits:
        group.append(split)
        group_weight += split.weight
        if group_weight >= target_weight:
            yield group
            group, group_weight = [], 0
    if group:
        yield group


def _read_lines(
    fs: FileSystem, root: str, split: _FileSplit
) -> Iterator[pa.RecordBatch]:
    with fs.open_input_file(f"{root}/{split.path}") as file:
        data = file.read_at(split.end - split.start, split.start)
        if b"\n" not in data:
            return
        line_prefix = _read_line_prefix(file, split.start)
    data = line_prefix + data
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    lines = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    positions = offsets[:-1] + split.start - len(line_prefix)
    yield pa.record_batch(
        {
            "path": pa.repeat(split.path, len(lines)),
            "position": positions,
            "line": lines,
        }
    )


def _read_line_prefix(file: pa.NativeFile, position: int) -> bytes:
    chunks, newline = [], b""
    while position and not newline:
        length = min(position, _LOOK_BACK_BYTES)
        position -= length
        _, newline, chunk = file.read_at(length, position).rpartition(b"\n")
        chunks.append(chunk)
    return b"".join(reversed(chunks))
