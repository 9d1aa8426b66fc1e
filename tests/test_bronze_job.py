"""Tests for the Bronze job. All malformed files and invalid values are synthetic."""

import json

import pytest

from stockstrata.jobs.bronze import BronzeRun, compact_bronze, run_bronze
from stockstrata.plans import silver
from stockstrata.plans.carried_fields import product_detail_columns
from stockstrata.sources.landing import LandingFolder
from tests.rows import (
    day,
    export,
    make_landed_files,
    write_file,
    make_snapshot,
    snapshots,
    values,
)
from tests.stops import stopped_at, list_table_files


def test_files_are_flattened_and_bad_input_is_counted_and_quarantined(
    spark, lake, tmp_path
):
    landing_dir = tmp_path / "landing"
    product = {
        "id": " 7 ",
        "title": " Tea ",
        "price": "n/a",
        "stock": -2.9,
        "minimumOrderQuantity": [1],
    }
    write_file(
        landing_dir,
        "store 1/a.json",
        export(product, None, {"id": 2**53 + 1, "weight": "1.9"}),
    )
    write_file(landing_dir, "cut.json", export({"id": 1})[:-3])
    write_file(landing_dir, "none.json", export())

    run = run_bronze(lake, LandingFolder(spark, landing_dir).read())

    assert run == BronzeRun(
        files=3, broken_files=1, empty_files=1, rows=3, rejected_values=2
    )
    snapshots_df = spark.table(lake.snapshots.name)
    assert values(
        snapshots_df,
        "source_file",
        "entry_no",
        "product_id",
        "title",
        "price",
        "stock",
        "weight",
    ) == [
        ("store 1/a.json", 0, 7, " Tea ", None, -2, None),
        ("store 1/a.json", 1, None, None, None, None, None),
        ("store 1/a.json", 2, 2**53 + 1, None, None, None, 1),
    ]
    assert len(set(values(snapshots_df, "ingestion_time"))) == 1
    rejected_files = values(lake.rejected_files.read(), "source_file", "verdict")
    assert rejected_files == [("cut.json", "malformed"), ("none.json", "empty")]
    rejected_values = values(lake.rejected_values.read(), "field_name", "value")
    assert rejected_values == [("minimumOrderQuantity", "[1]"), ("price", "n/a")]


def test_numeric_labels_preserve_formatting_and_duplicate_keys_use_last_value(
    spark, lake
):
    body = '{"products": [{"id": 1, "id": 2, "title": 7.50, "brand": 1e3, "category": "say \\"brand\\": 1,"}]}'
    run_bronze(lake, make_landed_files(spark, ("a", 1, body)))
    actual = values(lake.snapshots.read(), "product_id", "title", "brand", "category")
    assert actual == [(2, "7.50", "1e3", 'say "brand": 1,')]


def test_run_without_new_files_writes_nothing(spark, lake):
    files = [("a", 1, export({"id": 1})), ("broken", 1, "{")]
    run_bronze(lake, make_landed_files(spark, *files))
    table_files_before = list_table_files(lake, "bronze")
    spark.sql(f"DROP VIEW {lake.snapshots.name}")

    assert (
        run_bronze(
            lake, make_landed_files(spark, *files, ("a", 9000, export({"id": 2})))
        )
        == BronzeRun()
    )
    assert list_table_files(lake, "bronze") == table_files_before
    assert values(spark.table(lake.snapshots.name), "product_id") == [1]


def test_corrected_upload_is_loaded(spark, lake):
    run_bronze(lake, make_landed_files(spark, ("a", 1, "{")))
    run_bronze(
        lake, make_landed_files(spark, ("a", 1, "{"), ("a", 2, export({"id": 1})))
    )
    assert values(lake.snapshots.read(), "product_id") == [1]


def test_rewritten_file_with_future_timestamp_is_reloaded_once(spark, lake):
    lake.snapshots.append(
        snapshots(
            spark,
            make_snapshot(1, 5, on=3, file="a"),
            make_snapshot(2, 5, on=3, file="b"),
        )
    )
    files_df = make_landed_files(
        spark,
        ("a", 90_000, export({"id": 1, "stock": 6})),
        ("b", 3, export({"id": 2, "stock": 6})),
    )
    assert run_bronze(lake, files_df, reload_rewritten=True).rows == 1
    assert run_bronze(lake, files_df, reload_rewritten=True) == BronzeRun()
    actual = values(lake.snapshots.read(), "product_id", "stock", "load_reason")
    assert actual == [(1, 5, None), (1, 6, "rewritten"), (2, 5, None)]


def test_ingestion_time_is_monotonic_despite_clock_skew(spark, lake):
    lake.snapshots.append(snapshots(spark, make_snapshot(1, 5, on=90_000)))
    run_bronze(lake, make_landed_files(spark, ("a", 1, export({"id": 1, "stock": 6}))))
    assert values(silver.latest_inventory(lake.snapshots.read()), "stock") == [6]


def test_extra_field_columns_are_stable_across_type_changes_and_compaction(spark, lake):
    run_bronze(
        lake,
        make_landed_files(
            spark, ("a", 1, export({"id": 1, "SKU": "upper", "sourceFile": "own"}))
        ),
    )
    compact_bronze(lake)
    new_product = {"id": 2, "SKU": 5, "sku": "lower", "shelfSize": {"width": 2.5}}
    run_bronze(lake, make_landed_files(spark, ("b", 2, export(new_product))))

    columns = ("sku", "sku_2", "source_file_2", "shelf_size:width")
    actual = values(
        silver.clean(spark.table(lake.snapshots.name)),
        "source_file",
        *[f"string({c})" for c in columns],
    )
    assert actual == [
        ("a", "upper", None, "own", None),
        ("b", "5", "lower", None, "2.5"),
    ]


def test_schema_evolution_adds_fields_regardless_of_column_count(spark, lake):
    run_bronze(
        lake,
        make_landed_files(spark, ("a", 1, export({f"junk{i}": i for i in range(600)}))),
    )
    run_bronze(
        lake,
        make_landed_files(
            spark,
            ("b", 2, export({"sku": "x", "tags": [1, 2], "dimensions": {"width": 2}})),
        ),
    )
    snapshots_df = spark.table(lake.snapshots.name)
    assert values(
        snapshots_df, "string(sku)", "int(junk599)", "size(other_fields)"
    ) == [(None, 599, 600), ("x", None, 3)]
    assert values(snapshots_df.select(*product_detail_columns())) == [
        (None,) * 4,
        ("x", None, 2, 2.0),
    ]


def test_extra_field_values_pass_through_unchanged(spark, lake):
    run_bronze(
        lake,
        make_landed_files(
            spark,
            (
                "a",
                1,
                export({"brand": 7, "supplier": {"category": 7}, "it's ${x}\\": 1}),
            ),
        ),
    )
    ((brand, supplier, special_key_value),) = values(
        lake.snapshots.read(), "brand", "to_json(supplier)", "int(it_s_x)"
    )
    assert (brand, json.loads(supplier), special_key_value) == ("7", {"category": 7}, 1)


def test_declared_types_are_cast_per_element_and_persist_across_runs(spark, lake):
    typed_fields = {
        "tags": "array<string>",
        "size": "struct<width: double, boxes: array<int>>",
        "unsent": "date",
    }
    product = {
        "tags": ["a", 7, None],
        "size": {"width": " 2.5 ", "boxes": [1.9, "x", 2**40]},
        "note": [1],
    }
    run_bronze(
        lake,
        make_landed_files(spark, ("a", 1, export(product, {"tags": "a", "size": 3}))),
        typed_fields=typed_fields,
    )
    run_bronze(
        lake,
        make_landed_files(
            spark, ("b", 2, export({"tags": [], "size": {"width": True}}))
        ),
    )
    run_bronze(
        lake,
        make_landed_files(spark, ("c", 3, export({"note": "5"}))),
        typed_fields={**typed_fields, "note": "int"},
    )
    assert values(
        spark.table(lake.snapshots.name),
        "source_file",
        "tags",
        "size",
        "string(note)",
        "note_2",
    ) == [
        ("a", None, None, None, None),
        ("a", ["a", "7", None], (2.5, [1, None, None]), "[1]", None),
        ("b", [], (None, None), None, None),
        ("c", None, None, None, 5),
    ]
    assert (
        "unsent",
        "date",
    ) in lake.snapshots.read().dtypes and "size_2" not in lake.snapshots.read().columns


def test_run_with_only_malformed_files_counts_zero_byte_files_and_registers_table(
    spark, lake, tmp_path
):
    lake.snapshots.append(snapshots(spark, make_snapshot(1, 5, on=1)))
    spark.sql(f"DROP VIEW {lake.snapshots.name}")
    for name, text in {"cut.json": "{", "laden ü/100% no+bytes.json": ""}.items():
        write_file(tmp_path / "landing", name, text)
    runs = [
        run_bronze(lake, LandingFolder(spark, tmp_path / "landing").read())
        for _ in range(2)
    ]
    assert runs == [BronzeRun(files=2, broken_files=2), BronzeRun()]
    quarantined = values(lake.rejected_files.read(), "source_file", "verdict", "body")
    assert quarantined == [
        ("cut.json", "malformed", "{"),
        ("laden ü/100% no+bytes.json", "malformed", ""),
    ]
    assert spark.table(lake.snapshots.name).count() == 1


def test_load_writes_only_populated_extra_columns(spark, lake):
    run_bronze(
        lake,
        make_landed_files(
            spark, ("a", 1, export({"id": 1, "sku": "x", "colour": "red"}))
        ),
    )
    run_bronze(lake, make_landed_files(spark, ("b", 2, export({"id": 2, "sku": "y"}))))
    written_columns = spark.read.parquet(
        f"{lake.snapshots.last_commit().data_folder}/*2"
    ).columns
    assert "sku" in written_columns and "colour" not in written_columns
    assert values(
        spark.table(lake.snapshots.name), "string(sku)", "string(colour)"
    ) == [("x", "red"), ("y", None)]


@pytest.mark.parametrize("table", ["rejected_values", "snapshots", "loaded_files"])
def test_crash_at_any_commit_causes_no_data_loss_or_duplicates(spark, lake, table):
    files = [("a", 1, export({"id": 1, "stock": "many"})), ("broken", 1, "{")]
    with stopped_at(getattr(lake, table)):
        run_bronze(lake, make_landed_files(spark, *files))
    run_bronze(lake, make_landed_files(spark, *files, ("b", 2, export({"id": 2}))))

    assert (
        values(lake.snapshots.read(), "source_file")
        == values(lake.loaded_files.read(), "source_file")
        == ["a", "b"]
    )
    assert (
        lake.rejected_files.read().count() == lake.rejected_values.read().count() == 1
    )


def test_compaction_writes_one_file_per_date_partition_and_is_idempotent(spark, lake):
    rows = [
        make_snapshot(1, 5, on=1),
        make_snapshot(None, None, on=1),
        make_snapshot(1, 5, on=1.5),
        make_snapshot(2, 5, on=2),
    ]
    for _ in range(2):
        lake.snapshots.append(snapshots(spark, *rows))
    uncompacted_df = lake.snapshots.read()

    for _ in range(2):
        commit = compact_bronze(lake)
        assert values(
            spark.table(lake.snapshots.name), *uncompacted_df.columns
        ) == values(snapshots(spark, *rows))
    assert len(lake.snapshots.read().inputFiles()) == 2
    assert (
        spark.read.parquet(
            f"{commit.data_folder}/*/ingest_date={day(2).date()}"
        ).count()
        == 1
    )
    assert uncompacted_df.count() == 8
