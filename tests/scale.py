"""Helpers for exercising large-scale code paths on small tables and collecting task metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from swimmable.operators import components, group_fit, rolling, skew
from swimmable.sources import key_ranges


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins and lower hot-key and per-task size limits."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 2)
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        patch.setattr(skew, "PIECES_PER_TASK", 25)
        patch.setattr(group_fit, "MAX_POINTS_IN_TASK", 40)
        patch.setattr(components, "MAX_LINKS_PER_TASK", 40)
        patch.setattr(rolling, "STRETCH_ROWS", 3)
        patch.setattr(key_ranges, "ROWS_PER_FILE", 150)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


class TaskMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    bytes_held: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> TaskMetrics:
    """Run ``action`` and return the total rows its tasks read (from files or caches) and shuffled.

    ``bytes_held`` is the sum of each task's peak execution memory for sorts, aggregations and joins.
    """
    sc = spark.sparkContext

    def run_marker_stage() -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        (job_id,) = sc.statusTracker().getJobIdsForGroup(job_group)
        return sc.statusTracker().getJobInfo(job_id).stageIds[0]

    start_id = run_marker_stage()
    action()
    store = sc._jsc.sc().statusStore()
    stage_ids = filter(
        sc.statusTracker().getStageInfo, range(start_id + 1, run_marker_stage())
    )
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return TaskMetrics(
        sum(s.inputRecords() for s in stages),
        sum(s.shuffleWriteRecords() for s in stages),
        sum(s.peakExecutionMemory() for s in stages),
    )
