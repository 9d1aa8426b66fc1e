"""Folder and small-file operations on any file system that Spark supports."""

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# Value for maxFileAge: a file stream stops tracking, and ignores, files this much older than the newest one.
UNLIMITED_FILE_AGE = "36500d"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism at ``get_parallelism``, unless it is already configured.

    By default Spark launches one task per path, up to 10,000, which takes longer than reading small files does.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, get_parallelism(spark))


def get_input_file_urls(df: DataFrame) -> DataFrame:
    """Return ``inputFiles`` as a DataFrame with a ``url`` column, without transferring the paths to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    urls = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(urls, encoder), spark).toDF(
        "url"
    )


class Storage:
    """A wrapper around the Hadoop file system for ``location``. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._uri = getattr(spark._jvm, "java.net.URI")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._files.makeQualified(self._path(path)).toString()

    def arrow_uri(self, path: str) -> str:
        """Return the URI that executors use to access the path through ``pyarrow.fs``."""
        return quote(re.sub("^s3a:", "s3:", self.qualified(path)), safe="/:@")

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def status(self, url: str) -> tuple[str, int]:
        """Return the path of the file at ``url`` and its modification time in milliseconds."""
        file_status = self._files.getFileStatus(self._path(self._uri(url)))
        return file_status.getPath().toString(), file_status.getModificationTime()

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._files.mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, in ascending order."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode(errors="replace"))
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder in a single operation. Raises ``FileExistsError`` if the destination exists."""
        if self.exists(new_path):
            raise FileExistsError(new_path)
        if not self._files.rename(self._path(path), self._path(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")
        # If the destination folder was created concurrently, Hadoop moves the source into it and reports success.
        if self.exists(f"{new_path}/{path.rsplit('/', 1)[-1]}"):
            raise FileExistsError(new_path)
