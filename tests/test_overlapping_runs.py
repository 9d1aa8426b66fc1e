"""A run must fail, without losing or duplicating rows, if another run commits between its read and its write."""

from contextlib import contextmanager

import pytest

from stockstrata.jobs.bronze import compact_bronze, run_bronze
from stockstrata.jobs.inventory import merge_inventory_newer, upsert_inventory
from stockstrata.plans import silver
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.tables import ConcurrentWriteError
from tests.rows import export, make_landed_files, make_snapshot, snapshots, values


@pytest.fixture
def rival(spark, lake) -> Lakehouse:
    """Return a second Lakehouse over the same tables to simulate a concurrent process."""
    return Lakehouse(spark, lake.root, lake.schema_prefix)


@contextmanager
def overtaken(table, method: str, other_run):
    original_write = getattr(table, method)

    def write_after_other_run(*args, **kwargs):
        other_run()
        return original_write(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(table, method, write_after_other_run)
        yield


def test_concurrent_runs_do_not_load_a_file_twice(spark, lake, rival):
    files_df = make_landed_files(spark, ("a", 1, export({"id": 1})))
    with overtaken(lake.snapshots, "append", lambda: run_bronze(rival, files_df)):
        run_bronze(lake, files_df)
    assert run_bronze(lake, files_df).files == 0 and values(
        lake.snapshots.read(), "product_id"
    ) == [1]


def test_compaction_does_not_drop_concurrent_append(spark, lake, rival):
    lake.snapshots.append(snapshots(spark, make_snapshot(1, 5, on=1)))
    with overtaken(
        lake.snapshots,
        "rewrite",
        lambda: rival.snapshots.append(snapshots(spark, make_snapshot(2, 5, on=2))),
    ):
        compact_bronze(lake)
    assert values(lake.snapshots.read(), "product_id") == [1, 2]


@pytest.mark.parametrize("merge", [upsert_inventory, merge_inventory_newer])
def test_merge_does_not_overwrite_concurrent_merge(spark, lake, rival, merge):
    first_df, second_df, third_df = (
        silver.latest_inventory(snapshots(spark, make_snapshot(product_id, 5, on=1)))
        for product_id in (1, 2, 3)
    )
    merge(lake.inventory, first_df)
    with overtaken(lake.inventory, "merge", lambda: merge(rival.inventory, second_df)):
        merge(lake.inventory, third_df)
    merge(lake.inventory, third_df)
    assert values(lake.inventory.read(), "product_id") == [1, 2, 3]


def test_lakehouses_sharing_table_names_read_their_own_rows(spark, lake, tmp_path):
    other_lake = Lakehouse(spark, tmp_path / "other", lake.schema_prefix)
    lake.inventory.replace(spark.range(1))
    other_lake.inventory.replace(spark.range(2))
    assert [
        lakehouse.inventory.read_by_name().count() for lakehouse in (lake, other_lake)
    ] == [1, 2]
