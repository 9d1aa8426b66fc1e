"""Check every write a query makes for physical plans that work on test data but do not scale on a cluster."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.rows import get_physical_plan

UNSCALABLE_PATTERNS = {
    "forms all pairs of rows": r"CartesianProduct|BroadcastNestedLoopJoin",
    "calls Python for each row": r"BatchEvalPython",
    "sorts everything in one task": r"Sort \[.*\n.*Exchange SinglePartition",
}


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    for description, pattern in UNSCALABLE_PATTERNS.items():
        assert not re.search(pattern, plan), f"this plan {description}:\n{plan}"


@contextmanager
def only_scalable_writes() -> Iterator[None]:
    get_original_writer = DataFrame.write.fget

    def get_checked_writer(df: DataFrame):
        assert_scalable(df)
        return get_original_writer(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(get_checked_writer))
        yield
