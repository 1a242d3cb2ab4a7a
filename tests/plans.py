"""Helpers for inspecting Spark physical plans and task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``. After ``collect``, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the block's task count (``tasks``) and rows ``read`` and ``shuffled``."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    totals = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield totals
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    totals["read"] = sum(stage.inputRecords() for stage in stages)
    totals["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    totals["tasks"] = sum(stage.numCompleteTasks() for stage in stages)
