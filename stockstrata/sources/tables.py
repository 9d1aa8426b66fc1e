"""Plain Spark tables with atomic writes.

Spark writes to a hidden staging folder, and a single rename publishes it as the next numbered folder. Nothing is
overwritten or deleted, so a job can read the table it replaces, and uncommitted writes are never visible.
Each folder includes commit metadata: the schema, write metrics, and bookmarks that track how much input the
job has processed. The file system must support atomic folder renames.

A table supports one writer at a time. A write raises ``ConcurrentWriteError`` if another has committed since it
began or, for read-modify-write operations, since the version given in ``read_at``.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from pyspark.sql.types import LongType, StructField, StructType

from stockstrata.functions.times import utc_now
from stockstrata.operators.joins import prefilter_for_batch
from stockstrata.sources import catalog, dataset
from stockstrata.sources.catalog import BucketSpec, TableLayout
from stockstrata.sources.storage import UNLIMITED_FILE_AGE, Storage

COMMIT_COLUMN = "commit_no"

# In rewritten files, the number of the commit that originally appended the row.
_APPENDED_IN_COLUMN = "_appended_in"

_COMMIT_METADATA_PATH = "_commit/note.json"


class ConcurrentWriteError(FileExistsError):
    """Another writer committed first. This write changed nothing, and the job is safe to retry."""

    code = "CONCURRENT_WRITE"


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed write. ``data_folder`` contains the whole table, for path-based readers."""

    version: int
    data_folder: str
    schema: StructType
    partition_by: tuple[str, ...]
    buckets: BucketSpec | None
    metrics: dict[str, int]
    bookmarks: dict[str, int]

    @property
    def row_count(self) -> int:
        return self.metrics["num_output_rows"]


class Table:
    """A table stored in ``folder``. If ``name`` is set, every write also updates the catalog."""

    _note_pattern = f"v*/{_COMMIT_METADATA_PATH}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str | None = None,
        data_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.name = name
        self.data_format = data_format

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.folder)

    def last_commit(self) -> Commit | None:
        data_folder = self._storage.last_match(f"{self.folder}/v[0-9]*")
        if data_folder is None:
            return None
        metadata = json.loads(self._storage.read_text(self._last_note(data_folder)))
        return _parse_commit(metadata, data_folder)

    def exists(self) -> bool:
        return self.last_commit() is not None

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        commit = self.last_commit()
        return commit.version if commit else 0

    def bookmark(self, source: str) -> int:
        """Return the last committed position in ``source``, or 0 if none is recorded."""
        commit = self.last_commit()
        return commit.bookmarks.get(source, 0) if commit else 0

    def read(self, empty_like: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot; later commits don't affect the result.

        If the table doesn't exist, return an empty DataFrame with the schema of ``empty_like``, or raise without it.
        """
        if commit := self.last_commit():
            return self._read(commit)
        if empty_like is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return empty_like.limit(0)

    def read_by_name(self) -> DataFrame:
        """Read the catalog table with this name, which may have been registered externally."""
        self.register()
        return self.spark.table(self.name)

    def register(self) -> None:
        """Register the latest commit under the table's name, creating the catalog schema if needed."""
        commit = self.last_commit()
        if commit is not None:
            self._register(commit)

    def history(self) -> DataFrame:
        """Return one row per commit, in the schema expected by ``plans.commit_history``."""
        return self.spark.read.schema(dataset.SCHEMAS["table_history"]).json(
            f"{self.folder}/{self._note_pattern}"
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded versions and orphaned staging folders, which can be deleted while no job uses the table."""
        version_folders = self._storage.matches(f"{self.folder}/v[0-9]*")
        return version_folders[:-1] + self._storage.matches(f"{self.folder}/_draft-*")

    def publish(self, staging_folder: str, destination: str) -> None:
        """Make a staged write visible atomically. Fails if another writer has committed the same version."""
        self._storage.rename(staging_folder, destination)

    def _read(self, commit: Commit) -> DataFrame:
        return self.spark.read.load(commit.data_folder, self.data_format, commit.schema)

    def _register(self, commit: Commit) -> None:
        if self.name is not None:
            self._create_schema()
            self._register_files(commit)

    def _register_files(self, commit: Commit) -> None:
        layout = TableLayout(commit.schema, self.data_format)
        catalog.register_folder(
            self.spark, self.name, commit.data_folder, layout, version=commit.version
        )

    def _create_schema(self) -> None:
        if "." in self.name:
            parent_folder = self._storage.qualified(self.folder).rpartition("/")[0]
            catalog.create_schema(
                self.spark, self.name.rpartition(".")[0], parent_folder
            )

    def _begin(self, read_at: int | None) -> tuple[Commit | None, str]:
        """Begin a write, returning the latest commit and a new staging folder path."""
        last_commit = self.last_commit()
        if read_at is not None:
            self._require_version(read_at)
        return last_commit, f"{self.folder}/_draft-{uuid.uuid4().hex}"

    def _require_version(self, version: int) -> None:
        if self.version() != version:
            raise ConcurrentWriteError(
                f"[{ConcurrentWriteError.code}] {self.folder} is past version {version}"
            )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        *,
        after: Commit | None,
        schema: StructType,
        operation: str = "WRITE",
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        metrics: Mapping[str, Column] | None = None,
        bookmarks: Mapping[str, int] | None = None,
        unstored: Sequence[str] = (),
    ) -> None:
        """Write the data and metadata for the commit that follows ``after``, collecting metrics in the same pass.

        ``metrics`` are aggregates over ``rows``. They may reference the ``unstored`` columns, which are not written.
        """
        if buckets:
            rows = rows.repartition(buckets.number, buckets.key)
        metric_exprs = {"num_output_rows": count("*"), **(metrics or {})}
        observation = Observation()
        output_df = rows.observe(
            observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
        ).drop(*unstored)
        if buckets:
            self._create_schema()
            catalog.write_buckets(
                output_df, self.name, folder, buckets, self.data_format
            )
        else:
            output_df.write.format(self.data_format).partitionBy(*partition_by).save(
                self._rows_in(folder)
            )
        metadata = {
            "table_name": self.name or self.folder,
            "table_version": _next_version(after),
            "commit_time": utc_now().isoformat(),
            "operation": operation,
            "operation_metrics": observation.get,
            "bookmarks": {**(after.bookmarks if after else {}), **(bookmarks or {})},
            "partition_by": list(partition_by),
            "buckets": buckets,
            "schema": schema.jsonValue(),
        }
        self._storage.write_text(
            f"{folder}/{_COMMIT_METADATA_PATH}", json.dumps(metadata)
        )

    def _finish(
        self, staging_folder: str, destination: str, after: Commit | None
    ) -> Commit:
        self._require_version(after.version if after else 0)
        self.publish(staging_folder, destination)
        commit = self.last_commit()
        self._register(commit)
        return commit

    def _last_note(self, data_folder: str) -> str:
        return f"{data_folder}/{_COMMIT_METADATA_PATH}"

    def _rows_in(self, folder: str) -> str:
        return folder


class SnapshotTable(Table):
    """A table that is fully replaced on each write. The highest-numbered ``<folder>/v<n>/`` is the current snapshot."""

    def replace(
        self,
        rows: DataFrame,
        *,
        metrics: Mapping[str, Column] | None = None,
        bookmarks: Mapping[str, int] | None = None,
        read_at: int | None = None,
    ) -> Commit:
        """Replace the table's data and schema. ``metrics`` are aggregates to record with the commit."""
        last_commit, staging_folder = self._begin(read_at)
        self._write(
            rows,
            staging_folder,
            after=last_commit,
            schema=rows.schema,
            metrics=metrics,
            bookmarks=bookmarks,
        )
        return self._finish(
            staging_folder,
            f"{self.folder}/v{_next_version(last_commit):010d}",
            last_commit,
        )


class ReportTable(SnapshotTable):
    """A snapshot table whose current data is stored directly in ``path``, for readers that need a fixed location.

    Versions are committed to a hidden sibling folder, and the latest data is then moved to ``path``. The move takes
    two renames, between which ``path`` doesn't exist, and an in-flight read fails rather than mixing two versions.
    If the process stops between the renames, the next write or registration completes the move.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        data_format: str = "parquet",
    ):
        self.path = str(path).rstrip("/")
        super().__init__(
            spark,
            "{}{}_{}_versions".format(*self.path.rpartition("/")),
            name,
            data_format,
        )

    def last_commit(self) -> Commit | None:
        commit = super().last_commit()
        return commit and replace(commit, data_folder=self._waiting_rows() or self.path)

    def register(self) -> None:
        self._move_into_place()
        super().register()

    def publish(self, staging_folder: str, destination: str) -> None:
        super().publish(staging_folder, destination)
        self._move_into_place()

    def obsolete_folders(self) -> list[str]:
        return super().obsolete_folders() + self._storage.matches(
            f"{self.folder}/replaced-*"
        )

    def _rows_in(self, folder: str) -> str:
        return f"{folder}/rows"

    def _waiting_rows(self) -> str | None:
        latest_folder = self._storage.last_match(f"{self.folder}/v[0-9]*")
        return latest_folder and self._storage.last_match(self._rows_in(latest_folder))

    def _move_into_place(self) -> None:
        if not (pending_folder := self._waiting_rows()):
            return
        backup_folder = f"{self.folder}/replaced-{uuid.uuid4().hex}"
        if self._storage.exists(self.path):
            self._storage.rename(self.path, backup_folder)
        try:
            self._storage.rename(pending_folder, self.path)
        finally:
            if not self._storage.exists(self.path) and self._storage.exists(
                backup_folder
            ):
                self._storage.rename(backup_folder, self.path)


class AppendTable(Table):
    """A table that stores each append as a new ``commit_no=<n>`` partition."""

    _note_pattern = f"v*/{COMMIT_COLUMN}=*/{_COMMIT_METADATA_PATH}"

    def append(
        self,
        rows: DataFrame,
        *,
        bookmarks: Mapping[str, int] | None = None,
        read_at: int | None = None,
    ) -> Commit:
        """Append ``rows``. New columns are added to the schema and read as null in existing rows."""
        return self._add_commit(rows, read_at, bookmarks=bookmarks)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> Commit:
        """Append only rows with new ``keys``, so retries are idempotent. ``rows`` must be unique by ``keys``."""
        if version := self.version():
            rows = rows.join(
                prefilter_for_batch(rows, self.read(), keys), list(keys), "left_anti"
            ).select(*rows.columns)
        return self.append(rows, read_at=version)

    def rewrite(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        read_at: int | None = None,
    ) -> Commit:
        """Replace all commits with a single partition. Later appends must include the ``partition_by`` columns.

        The partition reuses the last append's number, so up-to-date consumers skip it. Rows that have a
        ``commit_no``, e.g. from ``read_numbered``, retain it, so lagging consumers read only unprocessed rows.
        """
        rows = rows.withColumnRenamed(COMMIT_COLUMN, _APPENDED_IN_COLUMN)
        return self._start_over(
            rows, read_at, operation="OPTIMIZE", partition_by=partition_by
        )

    def commits_stored(self) -> int:
        """Count the partitions a reader must list: one for the last rewrite, plus one per subsequent append."""
        last_commit = self.last_commit()
        return (
            last_commit.version - _parse_folder_number(last_commit.data_folder) + 1
            if last_commit
            else 0
        )

    def read_after(self, version: int) -> DataFrame:
        """Read the rows committed after ``version``, without listing the files of earlier commits."""
        return self.read_numbered(version).drop(COMMIT_COLUMN)

    def read_numbered(self, after: int = 0) -> DataFrame:
        """Read the same rows as ``read_after``, including the ``commit_no`` column."""
        commit = self.last_commit()
        return self._read_numbered(commit, after) if commit else self.read()

    def read_stream(self) -> DataFrame:
        """Stream the existing rows and all later appends, without emitting duplicates after a rewrite."""
        oldest = self._storage.matches(f"{self.folder}/v[0-9]*")[:1]
        if not oldest:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        last_commit = self.last_commit()
        schema = StructType(
            [
                field
                for field in last_commit.schema
                if field.name not in last_commit.partition_by
            ]
        )
        stream_df = self.spark.readStream.load(
            self.folder,
            self.data_format,
            schema,
            recursiveFileLookup=True,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        # In "v<rewrite>/commit_no=<append>", rewritten rows have an append number lower than the rewrite number.
        rewrite_no = (
            f"right(substring_index(_metadata.file_path, '/{COMMIT_COLUMN}=', 1), 10)"
        )
        append_no = f"substring_index(_metadata.file_path, '/{COMMIT_COLUMN}=', -1)"
        return stream_df.filter(
            f"{append_no} > {rewrite_no} OR {rewrite_no} = '{oldest[0][-10:]}'"
        ).select(*schema.names)

    def _add_commit(
        self,
        rows: DataFrame,
        read_at: int | None,
        unstored: Sequence[str] = (),
        **options,
    ) -> Commit:
        last_commit, staging_folder = self._begin(read_at)
        if last_commit is None:
            return self._start_over(rows, 0, unstored, **options)
        layout = {
            "partition_by": last_commit.partition_by,
            "buckets": last_commit.buckets,
        }
        schema = _merge_schemas(last_commit.schema, rows.drop(*unstored).schema)
        self._write(
            rows,
            staging_folder,
            after=last_commit,
            schema=schema,
            unstored=unstored,
            **layout,
            **options,
        )
        return self._finish(
            staging_folder,
            f"{last_commit.data_folder}/{COMMIT_COLUMN}={_next_version(last_commit):010d}",
            last_commit,
        )

    def _start_over(
        self,
        rows: DataFrame,
        read_at: int | None,
        unstored: Sequence[str] = (),
        **options,
    ) -> Commit:
        last_commit, staging_folder = self._begin(read_at)
        partition_folder = f"{staging_folder}/{COMMIT_COLUMN}={_parse_folder_number(self._last_partition(last_commit.data_folder)) if last_commit else 1:010d}"
        schema = rows.drop(_APPENDED_IN_COLUMN, *unstored).schema
        self._write(
            rows,
            partition_folder,
            after=last_commit,
            schema=schema,
            unstored=unstored,
            **options,
        )
        return self._finish(
            staging_folder,
            f"{self.folder}/v{_next_version(last_commit):010d}",
            last_commit,
        )

    def _read(self, commit: Commit) -> DataFrame:
        return self._read_numbered(commit, 0).drop(COMMIT_COLUMN)

    def _read_numbered(self, commit: Commit, after: int) -> DataFrame:
        folders = (
            self._partitions_after(commit, after) if after else [commit.data_folder]
        )
        df = self.spark.read.load(
            folders,
            self.data_format,
            self._layout(commit).schema,
            basePath=commit.data_folder,
        )
        numbered_df = df.withColumn(
            COMMIT_COLUMN, coalesce(_APPENDED_IN_COLUMN, COMMIT_COLUMN)
        ).drop(_APPENDED_IN_COLUMN)
        return numbered_df.filter(col(COMMIT_COLUMN) > after) if after else numbered_df

    def _register_files(self, commit: Commit) -> None:
        def list_partitions_after(version: int) -> list[str]:
            folders = self._partitions_after(commit, version)
            for column in commit.partition_by:
                folders = [
                    child
                    for folder in folders
                    for child in self._storage.matches(f"{folder}/{column}=*")
                ]
            return folders

        layout = self._layout(commit)
        query = self._query(commit)
        catalog.register_folder(
            self.spark,
            self.name,
            commit.data_folder,
            layout,
            query,
            commit.version,
            list_partitions_after,
        )

    def _layout(self, commit: Commit) -> TableLayout:
        commit_fields = [
            StructField(name, LongType())
            for name in (_APPENDED_IN_COLUMN, COMMIT_COLUMN)
        ]
        partition_by = (COMMIT_COLUMN, *commit.partition_by)
        return TableLayout(
            StructType([*commit.schema, *commit_fields]),
            self.data_format,
            partition_by,
            commit.buckets,
        )

    def _query(self, commit: Commit) -> str:
        """Build the SQL for the table's catalog view, with ``{files}`` as a placeholder for the underlying data."""
        return f"""SELECT * EXCEPT ({_APPENDED_IN_COLUMN}, {COMMIT_COLUMN}),
                coalesce({_APPENDED_IN_COLUMN}, {COMMIT_COLUMN}) AS {COMMIT_COLUMN}
            FROM {{files}} WHERE {COMMIT_COLUMN} <= {commit.version}"""

    def _partitions_after(self, commit: Commit, version: int) -> list[str]:
        prefix = f"{commit.data_folder}/{COMMIT_COLUMN}="
        if version >= _parse_folder_number(commit.data_folder):
            return [
                f"{prefix}{commit_no:010d}"
                for commit_no in range(version + 1, commit.version + 1)
            ]
        return [
            folder
            for folder in self._storage.matches(f"{prefix}*")
            if _parse_folder_number(folder) > version
        ]

    def _last_partition(self, data_folder: str) -> str:
        return self._storage.last_match(f"{data_folder}/{COMMIT_COLUMN}=*")

    def _last_note(self, data_folder: str) -> str:
        return f"{self._last_partition(data_folder)}/{_COMMIT_METADATA_PATH}"


class KeyedTable(AppendTable):
    """A bucketed, merge-on-read catalog table with one row per ``key``. Merges append only changed rows.

    Reads return the latest appended row for each key. Bucketing co-locates a key's rows, so neither reads nor merges
    shuffle the stored data. ``fold`` compacts the table by dropping superseded rows. If ``buckets`` is not set, the
    bucket count is fixed to the session's number of shuffle partitions at the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: str,
        buckets: int | None = None,
    ):
        super().__init__(spark, folder, name)
        self.key = key
        self.buckets = buckets

    def is_keyed(self) -> bool:
        """Return whether keys are known to be unique. False after a ``replace`` that allows duplicate keys."""
        commit = self.last_commit()
        return bool(commit and commit.buckets)

    def replace(
        self,
        rows: DataFrame,
        *,
        is_keyed: bool = False,
        read_at: int | None = None,
        **options,
    ) -> Commit:
        """Replace the table's data and schema. Unless ``is_keyed`` is set, duplicate keys are allowed and retained."""
        last_commit = self.last_commit()
        default_buckets = (
            last_commit.buckets.number
            if self.is_keyed()
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        buckets = (
            BucketSpec(self.key, self.buckets or default_buckets) if is_keyed else None
        )
        return self._start_over(rows, read_at, buckets=buckets, **options)

    def merge(
        self,
        merged_df: DataFrame,
        read_at: int,
        bookmarks: Mapping[str, int] | None = None,
        is_keyed: bool = True,
    ) -> Commit:
        """Commit ``merged_df`` as the version after ``read_at``. ``merge_action`` is used for metrics, not stored.

        Unchanged (``kept``) rows are rewritten only if ``merged_df`` or the table may contain duplicate keys.
        """
        metrics = {
            f"num_target_rows_{action}": F.expr(f"count_if(merge_action = '{action}')")
            for action in ("inserted", "updated")
        }
        options = {
            "operation": "MERGE" if read_at else "WRITE",
            "bookmarks": bookmarks,
            "unstored": ["merge_action"],
        }
        if not (is_keyed and self.is_keyed()):
            return self.replace(
                merged_df,
                is_keyed=is_keyed,
                read_at=read_at,
                metrics=metrics,
                **options,
            )
        metrics["num_table_rows"] = (
            metrics["num_target_rows_inserted"] + self.row_count()
        )
        return self._add_commit(
            merged_df.filter("merge_action <> 'kept'"),
            read_at,
            metrics=metrics,
            **options,
        )

    def row_count(self) -> int:
        commit = self.last_commit()
        return commit.metrics.get("num_table_rows", commit.row_count) if commit else 0

    def fold(self) -> Commit:
        """Compact the table, dropping superseded rows and applying the currently configured bucket count."""
        version = self.version()
        return self.replace(
            self.read(), is_keyed=self.is_keyed(), read_at=version, operation="OPTIMIZE"
        )

    def _read(self, commit: Commit) -> DataFrame:
        # Spark only gets bucketing metadata from the catalog.
        return self.read_by_name() if commit.buckets else super()._read(commit)

    def _query(self, commit: Commit) -> str:
        source_sql = f"{{files}} WHERE {COMMIT_COLUMN} <= {commit.version}"
        if commit.version == _parse_folder_number(commit.data_folder):
            return f"SELECT * EXCEPT ({_APPENDED_IN_COLUMN}, {COMMIT_COLUMN}) FROM {source_sql}"
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {self.key} ORDER BY {COMMIT_COLUMN} DESC)"
        )
        return f"""SELECT * EXCEPT ({_APPENDED_IN_COLUMN}, {COMMIT_COLUMN}, _place)
            FROM (SELECT *, {row_number_sql} AS _place FROM {source_sql}) WHERE _place = 1"""


def _parse_folder_number(folder: str) -> int:
    """Parse the numeric suffix of a version or commit folder name."""
    return int(folder[-10:])


def _next_version(last_commit: Commit | None) -> int:
    return last_commit.version + 1 if last_commit else 1


def _parse_commit(metadata: dict, data_folder: str) -> Commit:
    return Commit(
        version=metadata["table_version"],
        data_folder=data_folder,
        schema=StructType.fromJson(metadata["schema"]),
        partition_by=tuple(metadata["partition_by"]),
        buckets=BucketSpec(*metadata["buckets"]) if metadata.get("buckets") else None,
        metrics=metadata["operation_metrics"],
        bookmarks=metadata["bookmarks"],
    )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Reject type changes, which would make old files unreadable."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    for field in incoming:
        incoming_type = field.dataType.simpleString()
        if existing_types.get(field.name.lower(), incoming_type) != incoming_type:
            raise TypeError(
                f"column {field.name} is stored as {existing_types[field.name.lower()]}, not {incoming_type}"
            )
    return StructType(
        [
            *existing,
            *[field for field in incoming if field.name.lower() not in existing_types],
        ]
    )
