import csv
import json

import pytest

from stockstrata import offerings
from stockstrata.cli import main
from stockstrata.queries.index import discover_queries
from tests.rows import export, write_file, values

TEA = {
    "id": 1,
    "title": "Green tea",
    "category": "drinks",
    "price": 2.0,
    "stock": 2,
    "tags": ["loose"],
}
MUG = {"id": 2, "title": "Blue mug", "category": "cups", "price": 6.0, "stock": 300}


@pytest.fixture
def command(spark, lake, capsys):
    """Provide a CLI runner for the test lakehouse that returns stdout, parsed if it is a JSON object."""

    def run_command(name, *args, status=0):
        lake_args = ["--lake", lake.root, "--schema-prefix", lake.schema_prefix]
        assert main([name, *lake_args, *map(str, args)], spark) == status
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


@pytest.fixture
def landing(tmp_path):
    write_file(tmp_path / "landing", "store_1/first.json", export(TEA, MUG))
    return tmp_path / "landing"


def test_incremental_runs_and_table_maintenance(
    spark, lake, command, landing, tmp_path
):
    assert command("run", "--landing", landing)["send_alert"]
    write_file(landing, "store_1/second.json", export({**TEA, "stock": 40}))
    assert command("bronze", "--landing", landing)["rows"] == 1
    assert command("silver")["updated"] == 1
    assert command("gold") == {"low_stock_count": 0}

    assert "bronze|        3|" in command("verify")
    assert "|       0|      1|" in command("merges")
    assert "|  340|" in command(
        "sql", f"SELECT sum(stock) AS units FROM {lake.inventory.name}"
    )
    command("export", "category_stock_summary", tmp_path / "report")
    (report_path,) = (tmp_path / "report").glob("*.csv")
    assert [
        row["category"] for row in csv.DictReader(report_path.read_text().splitlines())
    ] == ["drinks", "cups"]

    assert command("tidy") == {"rewritten": []}
    compacted_tables = (
        lake.loaded_files,
        lake.merged_files,
        lake.silver_runs,
        lake.products,
        lake.inventory,
    )
    assert command("tidy", "--least-commits", 2) == {
        "rewritten": [table.name for table in compacted_tables]
    }
    assert (
        command("bronze", "--landing", landing)["files"]
        == command("silver")["new_files"]
        == 0
    )
    assert values(lake.silver_runs.read(), "run_no") == [1, 2, 3]

    assert command("compact") == {"rows": 3}
    assert [
        len(command("obsolete")[table])
        for table in ("bronze.snapshots", "silver.inventory")
    ] == [1, 1]
    assert command("archive", "--landing", landing, tmp_path / "archive") == {
        "archived": 2
    }
    assert command("import-logs")["entries"] > 0
    command("analyze", "stock_movements", "--output", tmp_path / "movements")
    assert values(
        spark.read.parquet(str(tmp_path / "movements")), "product_id", "stock_change"
    ) == [(1, 38)]


def test_run_without_data_exits_with_error(command, tmp_path):
    command("run", "--landing", tmp_path / "nothing", status=1)


def test_missing_table_and_ambiguous_merge_exit_with_error(lake, command, landing):
    command("analyze", "dead_stock", status=1)
    command("run", "--landing", landing, "--merge-rule", "newer")
    for name in ("second.json", "third.json"):
        write_file(landing, name, export(TEA))
    command("run", "--landing", landing, "--merge-rule", "newer", status=1)
    assert values(lake.run_log.read(), "status", "error_code") == [
        ("Failed", "MERGE_AMBIGUOUS"),
        ("Succeeded", None),
    ]

    # The default merge rule accepts the files that the "newer" rule rejected.
    assert command("silver")["new_files"] == 2
    command("repair")
    assert values(lake.inventory.read(), "product_id", "source_file") == [
        (1, "third.json"),
        (2, "store_1/first.json"),
    ]


def test_streaming_commands_process_landing_folder(lake, command, landing):
    assert command("watch", "--landing", landing) == {"bronze_version": 1}
    command("stream", "stock-alerts")
    assert values(lake.alert_feed.read(), "product_id", "alert_level") == [
        (1, "High"),
        (2, "Critical"),
    ]


def test_audits_landing_folder_before_ingestion(lake, command, landing):
    # The invalid stock value is synthetic test data.
    for name in ("a.json", "b.json"):
        write_file(landing, f"store_2/{name}", export({**TEA, "stock": "many"}))
    expected = {
        "landing_file_audit": "|     ok|      2|     true|         false|",
        "conversion_failures": "stock|      0|        2|       2|",
        "schema_drift_report": "stock|   string|      2|",
        "duplicate_deliveries": "|store_2/a.json|",
    }
    assert expected.keys() == offerings.AUDITS.keys()
    for name, row in expected.items():
        assert row in command("audit", name, "--landing", landing)
    assert (
        command("log-fetches", "--landing", landing)["hours"] >= 1
        and not lake.snapshots.exists()
    )


def test_within_option_filters_landing_files_by_glob(lake, command, landing):
    write_file(landing, "store_2/first.json", export(TEA))
    command("run", "--landing", landing, "--within", "store_3/*", status=1)
    assert command("bronze", "--landing", landing, "--within", "*_2")["rows"] == 1
    assert command("bronze", "--landing", landing)["files"] == 1


def test_health_reports_read_lakehouse_operational_metadata(
    lake, command, landing, tmp_path
):
    command("run", "--landing", tmp_path / "nothing", status=1)
    command("run", "--landing", landing)
    reports = {}
    for name in offerings.HEALTH_REPORTS:
        command("health", name, "--output", tmp_path / name)
        reports[name] = lake.spark.read.parquet(str(tmp_path / name))
    assert values(
        reports["run_outages"], "job_name", "failed_runs", "recovered_at IS NULL"
    ) == [("full_run", 1, False)]
    assert values(reports["run_log_daily_health"], "sum(succeeded)", "sum(failed)") == [
        (1, 1)
    ]
    assert values(reports["layer_runs"], "outcome") == ["completed"] * 3
    assert ("parse_files", 1) in values(reports["step_metrics"], "step", "completed")
    assert (lake.inventory.name, 1) in values(
        reports["table_commit_summary"], "table_name", "commits"
    )

    entry_count = command("import-logs")["entries"]
    assert [command("watch-logs") for _ in range(2)] == [{"counts_version": 1}] * 2
    assert sum(values(lake.hourly_log_counts.read(), "entries")) == entry_count


def test_trains_model_and_scores_subsequent_load(command, landing, tmp_path):
    command("bronze", "--landing", landing)
    assert command("train", "category", tmp_path / "model")["train_rows"] == 2
    write_file(landing, "store_1/second.json", export({"id": 3, "title": "Red mug"}))
    command("bronze", "--landing", landing)
    assert "| unlabeled|          NULL|              cups|" in command(
        "score", "category", tmp_path / "model"
    )


def test_all_analyses_run_on_pipeline_output(lake, command, landing):
    command("run", "--landing", landing)
    snapshots_df = lake.snapshots.read()
    inventory_df = lake.inventory.read()
    for analysis in offerings.ANALYSES.values():
        analysis(snapshots_df).collect()
    for check in offerings.INVENTORY_CHECKS.values():
        assert check(snapshots_df, inventory_df).isEmpty()
    assert {
        *offerings.ANALYSES,
        *offerings.INVENTORY_CHECKS,
    } <= discover_queries().keys()


def test_named_queries_are_listed_and_run_on_a_dataset(spark, awkward_dir, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    assert main(["query", "stock_alert_counts", "--data", awkward_dir], spark) == 0
    assert "low_stock_count" in capsys.readouterr().out
