"""Read and write whole files, represented as rows of ``(source_file, modified_time, body)``."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    regexp_replace,
    split,
    url_decode,
    url_encode,
    when,
)

from stockstrata.functions.times import to_utc_ntz
from stockstrata.sources.listing import list_files_recursive, with_contents
from stockstrata.sources.storage import (
    UNLIMITED_FILE_AGE,
    Storage,
    limit_listing_parallelism,
    get_input_file_urls,
    get_parallelism,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# File systems that executors can access through ``pyarrow.fs``.
_EXECUTOR_URI_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:")

# Make a URL-encoded path valid on any file system while leaving ordinary paths unchanged. A plus sign
# is safe to use as an escape marker because URL encoding has already replaced any literal ones.
_ESCAPES = (
    (r"\+", " "),
    (r"\*", "%2A"),
    (
        r"(?<!^)(?<!%2F)(?<!\.json)%2F(?!\z)",
        "/",
    ),  # Folder names must be non-empty and must not end in .json
    (r"(^|/)([._])", "$1+$2"),  # Prevent hidden names and path traversal
    (r"([^/]{200})(?=[^/])", "$1++/+"),  # Split long names across subfolders
    (r"(?<!\.json)\z", "+"),  # Prevent collisions between file and folder names
)

ESCAPED_FOLDER = "~escaped"

# Matches empty or dot segments, null characters, and names that could collide with a file, folder or ESCAPED_FOLDER.
_UNSAFE_PATH_PATTERN = rf"(^|/)\.{{0,2}}/|\x00|\.json/|^{ESCAPED_FOLDER}/|(?<!\.json)\z"
_MAX_FILENAME_BYTES = 255


class LandingFolder:
    """A folder tree in which each file is one single-line or multiline document.

    ``source_file`` is relative to the folder, so it is stable when the folder moves. As elsewhere in
    Spark, names starting with ``_`` or ``.`` are hidden. Set ``escaped_names`` to read a folder written by
    ``store_files``.

    Every read lists the folder. If that becomes too slow, restrict the listing to where new files land with the glob
    ``within``, such as ``2025/04/*``. This does not affect ``source_file``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        escaped_names: bool = False,
        within: str | None = None,
    ):
        limit_listing_parallelism(spark)
        self.spark = spark
        self._storage = Storage(spark, str(folder))
        self.folder = self._storage.qualified(str(folder)).rstrip("/")
        self.escaped_names = escaped_names
        self._within = within
        self._pattern = f"{self.folder}/{within}" if within else self.folder

    def exists(self) -> bool:
        return self._storage.last_match(self._pattern) is not None

    def read(self) -> DataFrame:
        """Read the current files as a batch. Files excluded by a filter on ``modified_time`` are not opened."""
        reader = self.spark.read.format("binaryFile").schema(_FILE_SCHEMA)
        files_df = reader.load(self._pattern, recursiveFileLookup=True)
        empty_files_df = self._empty_files(files_df)
        return (
            self._as_rows(files_df)
            if empty_files_df is None
            else self._as_rows(files_df).union(empty_files_df)
        )

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream each file once, with its contents at the time of discovery. Zero-byte files are skipped.

        In each micro-batch, executors list the folder and read the paths that are not yet in the state store.
        If ``max_files_per_trigger`` is set or ``pyarrow.fs`` doesn't support the file system, this falls back to
        Spark's file stream, which tracks all paths on the driver. The two modes have incompatible checkpoints.
        """
        if max_files_per_trigger is not None or not self.folder.startswith(
            _EXECUTOR_URI_SCHEMES
        ):
            return self._file_stream(max_files_per_trigger)
        if not self._storage.exists(self.folder):
            raise FileNotFoundError(f"there is no folder {self.folder}")
        uri = self._storage.arrow_uri(self.folder)
        trigger_df = self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        new_files_df = (
            list_files_recursive(trigger_df, uri, self._within)
            .dropDuplicates(["name"])
            .filter("length > 0")
        )
        return self._from_listing(with_contents(new_files_df, uri))

    def _from_listing(self, files_df: DataFrame) -> DataFrame:
        return files_df.withColumn(
            "path", concat(lit(f"{self.folder}/"), "name")
        ).select(
            self._source_file(),
            to_utc_ntz("timestamp_millis(millis)").alias("modified_time"),
            col("content").cast("string").alias("body"),
        )

    def _file_stream(self, max_files_per_trigger: int | None) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._as_rows(
            reader.load(
                self._pattern, recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
            )
        )

    def _as_rows(self, files_df: DataFrame) -> DataFrame:
        # Coalesce, or Spark would launch a task for every 32 files, however small they are.
        return files_df.select(
            self._source_file(),
            to_utc_ntz("_metadata.file_modification_time").alias("modified_time"),
            col("content").cast("string").alias("body"),
        ).coalesce(get_parallelism(self.spark))

    def _empty_files(self, files_df: DataFrame) -> DataFrame | None:
        """Return rows for zero-byte files, which Spark lists but omits from the scan."""
        scanned_df = files_df.selectExpr("_metadata.file_path AS url").coalesce(
            get_parallelism(self.spark)
        )
        normalized_url = "replace(url, ':///', ':/') AS url"
        listed_df, scanned_df = get_input_file_urls(files_df).selectExpr(
            normalized_url
        ), scanned_df.selectExpr(normalized_url)
        statuses = [
            self._storage.status(row.url)
            for row in listed_df.join(scanned_df, "url", "left_anti").collect()
        ]
        if not statuses:
            return None
        paths, modified_times = zip(*statuses)
        return (
            self.spark.createDataFrame(
                pa.table({"path": paths, "millis": modified_times})
            )
            .withColumn("modified_time", to_utc_ntz("timestamp_millis(millis)"))
            .select(self._source_file(), "modified_time", lit("").alias("body"))
        )

    def _source_file(self) -> Column:
        path = expr(f"substr(path, {len(self.folder) + 2})")
        return (_unescape_path(path) if self.escaped_names else path).alias(
            "source_file"
        )


def store_files(
    files_df: DataFrame,
    folder: str,
    path_column: str = "source_file",
    verbatim: bool = False,
) -> int:
    """Write each row's ``body`` unchanged to its own path under ``folder`` and return the number of files written.

    Executors write the files directly because Spark's writers can't set file names. Each write is atomic, and task
    retries are idempotent. Paths that could resolve outside the folder, be hidden from Spark or be invalid on some
    file system are escaped in a way that ``LandingFolder`` can reverse.

    With ``verbatim``, a path ending in ``.json`` is used as is, unless it would resolve outside the folder or is not a
    valid file path. In that case it is escaped and placed under ``ESCAPED_FOLDER``.
    """
    storage = Storage(files_df.sparkSession, str(folder))
    storage.make_folder(str(folder))
    root_uri = storage.arrow_uri(str(folder))

    def write_partition(batches):
        import uuid

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            created_dirs = set()
            for name, body in zip(batch["path"].to_pylist(), batch["body"].to_pylist()):
                path = f"{root}/{name}"
                parent = path.rpartition("/")[0]
                if parent not in created_dirs:
                    fs.create_dir(parent)
                    created_dirs.add(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body)
                fs.move(temp_path, path)
            yield pa.record_batch({"files": [batch.num_rows]})

    path = (_escape_path_if_unsafe if verbatim else _escape_path)(col(path_column))
    contents_df = files_df.select(
        path.alias("path"), col("body").cast("binary").alias("body")
    )
    return (
        contents_df.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def _escape_path_if_unsafe(path: Column) -> Column:
    is_too_long = F.exists(
        split(path, "/"), lambda name: octet_length(name) > _MAX_FILENAME_BYTES
    )
    escaped = concat(lit(f"{ESCAPED_FOLDER}/"), _escape_path(path))
    return when(path.rlike(_UNSAFE_PATH_PATTERN) | is_too_long, escaped).otherwise(path)


def _escape_path(path: Column) -> Column:
    path = url_encode(path)
    for pattern, replacement in _ESCAPES:
        path = regexp_replace(path, pattern, replacement)
    return path


def _unescape_path(path: Column) -> Column:
    return url_decode(regexp_replace(path, r"\+\+/\+|\+", ""))
