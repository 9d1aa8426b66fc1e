"""Fault injection helpers that simulate a process crash at a given commit."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.tables import Table


@contextmanager
def stopped_at(table: Table, after_commit: bool = False):
    """Inject a failure just before or after the next commit to ``table`` and assert that the block raises it."""
    original_publish = table.publish

    def fail_publish(staging_path: str, destination: str) -> None:
        if after_commit:
            original_publish(staging_path, destination)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(table, "publish", fail_publish)
        yield


def list_table_files(lake: Lakehouse, layer: str) -> set[Path]:
    return set(Path(lake.root.removeprefix("file:"), layer).rglob("*"))
