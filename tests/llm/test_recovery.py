"""Test that results can be recomputed after losing the executors that ran upstream stages."""

import pytest

from oreflow.llm import queries
from tests.support import data_dir


def simulate_executor_loss(spark) -> None:
    """Remove the shuffle files and cached blocks held by the session's only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    shuffle_ids = spark_env.mapOutputTracker().shuffleStatuses().keysIterator()
    while shuffle_ids.hasNext():
        spark_env.shuffleManager().unregisterShuffle(shuffle_ids.next())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def collect_with_task_count(df, job_group):
    """Collect a DataFrame and return the number of completed tasks and the sorted rows."""
    sc = df.sparkSession.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = sorted(df.collect())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return (
        sum(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        ),
        rows,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_copies,
        queries.texts_without_boilerplate,
        queries.exact_copies,
        queries.packed_pieces,
        queries.repeated_passages,
    ],
)
def test_recomputes_same_rows_after_executor_loss(spark, large_lookups, query):
    result_df = query(spark, data_dir("sf0.001"))
    expected = sorted(result_df.collect())
    baseline_task_count, _ = collect_with_task_count(
        result_df, f"{query.__name__} as usual"
    )

    simulate_executor_loss(spark)
    recovery_task_count, rows = collect_with_task_count(
        result_df, f"{query.__name__} after the loss"
    )
    assert recovery_task_count > baseline_task_count
    assert rows == expected
