import csv
import os
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr

from stockstrata.functions.times import time_literal
from stockstrata.sources import catalog
from stockstrata.sources.exports import export_sorted
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.landing import LandingFolder, store_files
from stockstrata.sources.logs import read_log_files
from stockstrata.sources.storage import Storage
from stockstrata.sources.tables import SnapshotTable
from stockstrata.sources.workspace import materialize, shared_folder, temporary_steps
from tests.awkward_data import PATHS
from tests.rows import day, make_df, make_landed_files, write_file, values


def test_replacing_table_from_itself_preserves_snapshot_isolation(spark, lake):
    table = lake.low_stock
    table.replace(spark.range(3))
    original_df = table.read()
    commit = table.replace(
        table.read_by_name().filter("id > 0").selectExpr("id", "id * 2 AS doubled")
    )
    table.register()

    by_path_df = spark.sql(f"SELECT * FROM parquet.`{commit.data_folder}`")
    assert values(spark.table(table.name)) == values(by_path_df) == [(1, 2), (2, 4)]
    assert values(original_df, "id") == [0, 1, 2]

    table.replace(table.read().filter("id = 2"))
    assert values(spark.table(table.name)) == [(2, 4)]
    history = values(
        table.history(), "table_version", "operation_metrics.num_output_rows"
    )
    assert history == [(1, "3"), (2, "2"), (3, "1")]


def test_failed_write_leaves_table_unchanged(spark, lake):
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS id"
    )
    for table, write in [
        (lake.inventory, lake.inventory.replace),
        (lake.snapshots, lake.snapshots.append),
    ]:
        write(spark.range(2))
        with pytest.raises(SparkRuntimeException, match="lost"):
            write(failing_df)
        assert (
            values(table.read(), "id") == values(table.read_by_name(), "id") == [0, 1]
        )
        assert ["_draft-" in folder for folder in table.obsolete_folders()] == [True]


def test_second_concurrent_commit_fails(spark, lake):
    class ConflictingTable(SnapshotTable):
        def publish(self, staging_path, destination):
            lake.low_stock.replace(spark.range(1))
            super().publish(staging_path, destination)

    with pytest.raises(FileExistsError):
        ConflictingTable(spark, lake.low_stock.folder).replace(spark.range(5))
    assert values(lake.low_stock.read(), "id") == [0]


def test_append_evolves_schema_without_rewriting_existing_files(spark, lake):
    table = lake.snapshots
    table.append(spark.range(1), bookmarks={"feed": 7})
    original_files = set(table.read().inputFiles())
    table.append(make_df(spark, "note string, id bigint", [("new", 1)]))
    table.append(make_df(spark, "id bigint", [(2,)]))

    assert values(spark.table(table.name)) == [
        (0, None, 1),
        (1, "new", 2),
        (2, None, 3),
    ]
    assert original_files < set(table.read().inputFiles())
    assert values(table.read_after(1), "id") == [1, 2]
    assert (table.bookmark("feed"), table.bookmark("other")) == (7, 0)
    with pytest.raises(TypeError, match="stored as bigint"):
        table.append(make_df(spark, "id string", [("x",)]))


def test_rewrite_does_not_drop_concurrent_append(spark, lake, monkeypatch):
    table = lake.snapshots
    other_writer = Lakehouse(spark, lake.root, lake.schema_prefix).snapshots
    table.append(spark.range(1))
    original_write = table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda *args, **kwargs: (
            original_write(*args, **kwargs),
            other_writer.append(spark.range(1, 2)),
        )[0],
    )
    with pytest.raises(FileExistsError):
        table.rewrite(table.read())
    assert values(table.read(), "id") == [0, 1]


def test_registering_never_drops_a_managed_table(spark, lake):
    lake.create_schemas()
    spark.range(2).write.saveAsTable(lake.products.name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_folder(
            spark,
            lake.products.name,
            lake.products.folder,
            catalog.TableLayout(spark.range(1).schema),
        )
    assert spark.table(lake.products.name).count() == 2


def test_catalog_table_returns_all_rows_throughout_layout_change(
    spark, lake, monkeypatch
):
    table = lake.snapshots
    run_sql = spark.sql
    row_counts = []
    table.append(spark.range(3))

    def run_sql_and_record_count(statement):
        result = run_sql(statement)
        row_counts.append(spark.table(table.name).count())
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_count)
    table.append(spark.range(2).selectExpr("id", "'new' AS note"))
    for _ in range(2):
        table.rewrite(
            table.read().withColumn("part", expr("id % 2")), partition_by=["part"]
        )
    assert row_counts == sorted(row_counts) and set(row_counts) == {3, 5}
    assert (
        len(spark.catalog.listTables(f"{lake.schema_prefix}bronze", "snapshots*")) == 3
    )


def test_report_remains_readable_by_path_after_failed_writes(spark, lake, monkeypatch):
    report = lake.stock_alerts
    original_rename = Storage.rename

    def read_by_path():
        return values(
            spark.sql(f"SELECT * FROM parquet.`{lake.root}/gold/stock_alerts`")
        )

    def fail_staged_rows_rename(storage, path, new_path):
        if path.endswith("/rows"):
            raise OSError("refused")
        original_rename(storage, path, new_path)

    for df in (spark.range(3), spark.range(7, 8)):
        report.replace(df)
        assert read_by_path() == values(spark.table(report.name)) == values(df)
    with pytest.raises(SparkRuntimeException, match="lost"):
        report.replace(
            spark.range(1).selectExpr("IF(id = 0, raise_error('lost'), id) AS id")
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="refused"):
        patch.setattr(Storage, "rename", fail_staged_rows_rename)
        report.replace(spark.range(1).selectExpr("id", "'wider' AS note"))
    assert read_by_path() == [(7,)]
    report.register()
    assert read_by_path() == values(spark.table(report.name)) == [(0, "wider")]


def test_tables_can_be_reregistered_after_schema_is_dropped(spark, lake):
    lake.snapshots.append(spark.range(2))
    spark.sql(f"DROP SCHEMA {lake.schema_prefix}bronze CASCADE")
    renamed_lake = Lakehouse(
        spark, lake.root, names={"bronze.snapshots": f"{lake.schema_prefix}raw.feed"}
    )
    renamed_lake.register_tables()
    assert spark.table(f"{lake.schema_prefix}raw.feed").count() == 2
    with pytest.raises(ValueError, match="no such tables"):
        Lakehouse(spark, lake.root, names={"bronze.typo": "a.b"})


def test_materialize_writes_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(2)).inputFiles())


def test_temporary_steps_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(2))
    with pytest.raises(RuntimeError, match="stopped"), temporary_steps(spark):
        files = [
            Path(file.removeprefix("file:"))
            for file in materialize(outer_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise RuntimeError("stopped")
    assert not any(file.parent.exists() for file in files) and outer_df.count() == 2


def test_stored_paths_and_bodies_round_trip_without_path_traversal(spark, tmp_path):
    colliding_paths = [
        "",
        "a",
        "a/",
        "a/b",
        "c.json",
        "c.json/d",
        "x" * 200,
        "x" * 200 + "_" * 300,
        "é" * 150 + "/+",
    ]
    files = [
        (path, 0, f"\ufeff{path}\r\n é\n")
        for path in [*PATHS, *colliding_paths, "../../out.json", "b._COPYING_"]
    ]
    folder = tmp_path / "deep" / "the folder"
    assert store_files(make_landed_files(spark, *files), folder) == len(files)
    stored_df = LandingFolder(spark, folder, escaped_names=True).read()
    assert values(stored_df, "source_file", "body") == sorted(
        (path, body) for path, _, body in files
    )
    assert all(folder in path.parents for path in tmp_path.rglob("*") if path.is_file())


def test_modified_time_filter_skips_older_files_without_opening_them(
    spark, tmp_path, settings
):
    settings({"spark.sql.sources.binaryFile.maxLength": 5})
    for name, day_no, text in [
        ("old.json", 1, "too long to open"),
        ("store 1/new%20.json", 2, "{}"),
    ]:
        os.utime(
            write_file(tmp_path, name, text),
            (0, day(day_no).replace(tzinfo=UTC).timestamp()),
        )
    recent_df = (
        LandingFolder(spark, tmp_path)
        .read()
        .filter(col("modified_time") >= time_literal(day(2)))
    )
    assert values(recent_df) == [("store 1/new%20.json", day(2), "{}")]


def test_log_lines_are_numbered_across_file_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    write_file(tmp_path, "site/long.log", "\n".join(lines) + "\n")
    assert values(read_log_files(spark, tmp_path), "line_no", "line_text") == list(
        enumerate(lines, 1)
    )


def test_export_is_globally_sorted_across_files(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.enabled": False})
    rows = [((i * 37) % 100, ' a "b",\nc ') for i in range(100)]
    export_sorted(
        make_df(spark, "stock bigint, name string", rows),
        tmp_path / "out",
        ["stock"],
        "csv",
    )
    files = sorted(Path(tmp_path, "out").glob("*.csv"))
    exported = [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]
    assert len(files) > 1 and [
        (int(row["stock"]), row["name"]) for row in exported
    ] == sorted(rows)
