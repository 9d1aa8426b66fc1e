from functools import partial
from threading import Barrier

from stockstrata.concurrency import run_concurrently


def test_actions_isolate_local_properties_and_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    barrier = Barrier(4, timeout=60)

    def action(action_id: int) -> tuple[str, str]:
        sc.setLocalProperty("number", str(action_id))
        barrier.wait()
        return sc.getLocalProperty("number"), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "caller")
    try:
        results = run_concurrently(
            spark, *[partial(action, action_id) for action_id in range(4)]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(str(action_id), "caller") for action_id in range(4)]
    assert sc.getLocalProperty("number") is None
