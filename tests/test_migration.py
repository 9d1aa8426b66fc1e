import pytest
from pyspark.sql.functions import expr

from stockstrata.cli import main
from stockstrata.jobs.full_run import run_all
from stockstrata.jobs.migration import import_bronze, import_inventory
from stockstrata.sources import dataset
from stockstrata.sources.landing import LandingFolder
from tests.comparison import assert_same_rows
from tests.rows import day, export, make_df, write_file, values


def test_pipeline_resumes_from_imported_legacy_bronze_table(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    tea = {
        "id": 1,
        "title": "Tea",
        "stock": 50,
        "weight": 1.9,
        "minimumOrderQuantity": 6,
        "tags": ["loose"],
    }
    write_file(landing_dir, "store 1/a+b.json", export(tea, {**tea, "stock": 2}))
    legacy_df = (
        spark.read.json(str(landing_dir), multiLine=True, recursiveFileLookup=True)
        .selectExpr("inline(products)", "input_file_name() AS source_file")
        .withColumn("ingestion_time", expr("TIMESTAMP '2025-01-02 00:00:00Z'"))
    )
    legacy_df.withColumnRenamed("id", "product_id").write.parquet(str(tmp_path / "old"))

    lake_args = ["--lake", lake.root, "--schema-prefix", lake.schema_prefix]
    assert (
        main(
            [
                "import-table",
                *lake_args,
                "bronze",
                str(tmp_path / "old"),
                "--landed-in",
                landing_dir.as_uri(),
            ],
            spark,
        )
        == 0
    )
    write_file(landing_dir, "new.json", export({"id": 2, "stock": 20, "tags": "none"}))
    run = run_all(lake, LandingFolder(spark, landing_dir))

    assert (run.bronze.files, run.low_stock_count) == (1, 1)
    columns = "source_file", "weight", "minimum_order_quantity", "to_json(tags)"
    assert values(lake.snapshots.read(), *columns)[:2] == [
        ("new.json", None, None, '"none"'),
        ("store 1/a+b.json", 1, 6, '["loose"]'),
    ]
    assert values(
        lake.inventory.read().filter("product_id = 1"), "stock", "ingestion_time"
    ) == [(2, day(1))]


def test_bronze_import_preserves_native_schema_rows_and_rejects_reimport(
    spark, lake, awkward_dir
):
    snapshots_df = dataset.snapshots(spark, awkward_dir)
    import_bronze(lake, snapshots_df)
    assert_same_rows(lake.snapshots.read().collect(), snapshots_df.collect())
    with pytest.raises(ValueError, match="written already"):
        import_bronze(lake, snapshots_df)


def test_legacy_inventory_import_preserves_duplicate_products(spark, lake):
    schema = "product_id int, stock int, price float, ingestion_time timestamp_ntz"
    import_inventory(
        lake,
        make_df(spark, schema, [(1, 5, 1.5, day(1)), (1, None, None, None)]),
        "file:///landing",
    )
    assert values(lake.inventory.read()) == [
        (1, 0, 0.0, None, None, "Low"),
        (1, 5, 1.5, day(1), None, "Low"),
    ]
    assert lake.inventory.read().dtypes[:3] == [
        ("product_id", "bigint"),
        ("stock", "bigint"),
        ("price", "double"),
    ]
