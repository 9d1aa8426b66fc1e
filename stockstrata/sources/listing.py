"""Distributed file listing and reading on executors.

Spark's file sources collect every file status on the driver, and its file stream does so for every micro-batch.
Here each file is a DataFrame row that never reaches the driver. The folder must be accessible to ``pyarrow.fs``.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "millis": pa.int64(),
        "length": pa.int64(),
    }
)

# Folders up to this depth are distributed across tasks. Deeper folders are listed by the task that discovers them.
_PARALLEL_LISTING_DEPTH = 3
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 2**24


def list_files_recursive(
    trigger_df: DataFrame, uri: str, path_glob: str | None = None
) -> DataFrame:
    """List the non-hidden files under ``uri`` as ``(name, millis, length)``, once per row of ``trigger_df``.

    ``name`` is the relative path and ``millis`` is the modification time. If ``path_glob`` is set, only matching
    files and folders are listed.
    """
    globs = [
        [part for part in glob.split("/") if part not in ("", ".")]
        for glob in _glob_to_fnmatch_patterns(path_glob or "")
    ]
    schema = "name string, is_folder boolean, millis bigint, length bigint"
    entries_df = trigger_df.selectExpr(
        "'' AS name", "true AS is_folder", "0L AS millis", "0L AS length"
    )
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, uri, globs, False), schema
        )
        entries_df = entries_df.repartition(
            trigger_df.sparkSession.sparkContext.defaultParallelism, "name"
        )
    return entries_df.mapInArrow(
        partial(_expand_folders, uri, globs, True), schema
    ).drop("is_folder")


def with_contents(files_df: DataFrame, uri: str) -> DataFrame:
    """Read files from ``list_files_recursive`` as ``(name, millis, content)``, buffering only a few MB per task."""
    schema = "name string, millis bigint, content binary"
    return files_df.select("name", "millis").mapInArrow(
        partial(_read_files, uri), schema
    )


def _glob_to_fnmatch_patterns(glob: str) -> list[str]:
    """Convert a Hadoop glob to ``fnmatch`` patterns, expanding ``{a,b}`` and translating negations and escapes."""
    if match := re.search(r"(?<!\\)\{([^{}]*)\}", glob):
        prefix = glob[: match.start()]
        suffix = glob[match.end() :]
        return [
            pattern
            for option in match[1].split(",")
            for pattern in _glob_to_fnmatch_patterns(prefix + option + suffix)
        ]
    return [re.sub(r"\\(.)", r"[\1]", glob.replace("[^", "[!"))]


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _expand_folders(
    uri: str,
    globs: list[list[str]],
    to_any_depth: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row with its entries and pass file rows through unchanged."""
    fs, root = FileSystem.from_uri(uri)

    def list_entries(folder: str) -> Iterator[dict]:
        for entry in fs.get_file_info(
            FileSelector(f"{root}/{folder}", allow_not_found=True)
        ):
            name = folder + entry.base_name
            parts = name.split("/")
            matching_globs = [
                glob for glob in globs if all(map(fnmatchcase, parts, glob))
            ]
            if _is_hidden(entry.base_name) or not matching_globs:
                continue
            if entry.type == FileType.Directory:
                yield from (
                    list_entries(f"{name}/")
                    if to_any_depth
                    else [{"name": f"{name}/", "is_folder": True}]
                )
            elif entry.is_file and len(parts) >= min(map(len, matching_globs)):
                yield {
                    "name": name,
                    "is_folder": False,
                    "millis": entry.mtime_ns // 10**6,
                    "length": entry.size,
                }

    rows = (row for batch in batches for row in batch.to_pylist())
    expanded_rows = (
        entry
        for row in rows
        for entry in (list_entries(row["name"]) if row["is_folder"] else [row])
    )
    while entries := list(islice(expanded_rows, _BATCH_ENTRIES)):
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _read_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, name in enumerate(batch["name"].to_pylist(), 1):
            with fs.open_input_file(f"{root}/{name}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                chunk = batch[end - len(contents) : end]
                yield pa.record_batch(
                    [*chunk.columns, pa.array(contents, pa.binary())],
                    ["name", "millis", "content"],
                )
                contents, buffered_bytes = [], 0
