"""Register folders of data files in the Spark catalog.

Each name is a view over an external table. Spark can't change a table's schema or partitioning atomically, but it can
repoint a view to another table, so readers always see either the complete old version or the complete new one.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """Bucketing of a table by the hash of ``key``, matching a shuffle into ``number`` partitions."""

    key: str
    number: int


class TableLayout(NamedTuple):
    """The schema, file format, partitioning and bucketing of a table."""

    schema: StructType
    data_format: str = "parquet"
    partition_by: Sequence[str] = ()
    buckets: BucketSpec | None = None

    def ddl(self) -> str:
        partitioning = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        bucketing = (
            "CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1} BUCKETS".format(*self.buckets)
            if self.buckets
            else ""
        )
        return f"({self.schema.toNullable().toDDL()}) USING {self.data_format} {partitioning} {bucketing}"


def create_schema(spark: SparkSession, name: str, folder: str) -> None:
    """Create the schema if it is missing. Its location is a subfolder, so dropping it doesn't delete ``folder``."""
    if not spark.catalog.databaseExists(_quote_identifier(name)):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} LOCATION {_sql_string_literal(f'{folder}/{name}.db')}"
        )


def write_buckets(
    df: DataFrame,
    name: str,
    folder: str,
    buckets: BucketSpec,
    data_format: str = "parquet",
) -> None:
    """Write bucketed files for the table ``name`` to a new folder without changing its catalog entry.

    Spark only supports bucketed writes to a named table, so this uses a temporary external staging table.
    """
    staging_table = _quote_identifier(f"{name}_draft_{uuid.uuid4().hex}")
    writer = df.write.bucketBy(buckets.number, buckets.key).sortBy(buckets.key)
    writer.saveAsTable(staging_table, data_format, path=folder)
    df.sparkSession.sql(f"DROP TABLE {staging_table}")


def register_folder(
    spark: SparkSession,
    name: str,
    folder: str,
    layout: TableLayout,
    query: str = "SELECT * FROM {files}",
    version: int = 0,
    get_partitions_since: Callable[[int], Sequence[str]] = lambda version: (),
) -> None:
    """Register ``name`` as a view that runs ``query`` over ``folder``. Idempotent for the same folder and ``version``.

    ``get_partitions_since`` returns the partition folders added since a version, which avoids a full listing.
    An existing external table with this name is replaced and its files are kept; any other name conflict is an error.
    """
    view, ddl = _quote_identifier(name), layout.ddl()
    current_properties = _get_registered_properties(spark, name)
    if (current_properties.get("folder"), current_properties.get("version")) == (
        folder,
        str(version),
    ):
        return

    # The catalog stores a location per partition, so a partitioned table can't be repointed to a new folder.
    table_signature = ddl + folder if layout.partition_by else ddl
    backing_table = _quote_identifier(
        f"{name}_files_{hashlib.sha256(table_signature.encode()).hexdigest()[:12]}"
    )
    is_new = backing_table != current_properties.get("files")
    if is_new:
        spark.sql(f"DROP TABLE IF EXISTS {backing_table}")
        spark.sql(
            f"CREATE TABLE {backing_table} {ddl} LOCATION {_sql_string_literal(folder)}"
        )
    elif not layout.partition_by:
        spark.sql(
            f"ALTER TABLE {backing_table} SET LOCATION {_sql_string_literal(folder)}"
        )
    if new_paths := get_partitions_since(
        0 if is_new else int(current_properties["version"])
    ):
        partitions = " ".join(
            _partition_clause(path, len(layout.partition_by)) for path in new_paths
        )
        spark.sql(f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {partitions}")

    # Retain the previous backing table for readers that have already resolved the view.
    previous_table = current_properties.get("files" if is_new else "previous_files", "")
    properties = {
        "folder": folder,
        "version": str(version),
        "files": backing_table,
        "previous_files": previous_table,
    }
    properties = f"TBLPROPERTIES ({', '.join(f'{key} = {_sql_string_literal(value)}' for key, value in properties.items())})"
    if not current_properties:
        spark.sql(
            f"CREATE VIEW {view} {properties} AS {query.format(files=backing_table)}"
        )
        return
    spark.sql(f"ALTER VIEW {view} AS {query.format(files=backing_table)}")
    spark.sql(f"ALTER VIEW {view} SET {properties}")
    if current_properties["previous_files"] not in ("", previous_table, backing_table):
        spark.sql(f"DROP TABLE IF EXISTS {current_properties['previous_files']}")


def _get_registered_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the registered view's properties, or ``{}`` if there is none. Drops a conflicting external table."""
    quoted_name = _quote_identifier(name)
    if not spark.catalog.tableExists(quoted_name):
        return {}
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {quoted_name}").collect())
    if "previous_files" in properties:
        return properties
    if spark.catalog.getTable(quoted_name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists already and is not an external table")
    spark.sql(f"DROP TABLE {quoted_name}")
    return {}


def _partition_clause(folder: str, depth: int) -> str:
    values = (part.split("=", 1) for part in folder.split("/")[-depth:])
    partition_spec = ", ".join(
        f"{column} = {_sql_string_literal(unquote(value))}" for column, value in values
    )
    return f"PARTITION ({partition_spec}) LOCATION {_sql_string_literal(folder)}"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
