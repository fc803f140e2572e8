"""Helpers for measuring a workload's resource usage in a local Spark session."""

import time
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_max_task_shuffle_rows(
    spark: SparkSession, workload: Callable[[], object]
) -> int:
    """Run ``workload`` and return the maximum number of shuffle records read by a single task."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        workload()
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in scala_sc.statusTracker().getJobIdsForTag(job_tag)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_lists = [
        scala_sc.statusStore().taskList(stage_id, 0, 10_000) for stage_id in stage_ids
    ]
    task_metrics = (
        tasks.apply(index).taskMetrics()
        for tasks in task_lists
        for index in range(tasks.size())
    )
    return max(
        metrics.get().shuffleReadMetrics().recordsRead()
        for metrics in task_metrics
        if metrics.isDefined()
    )


def measure_leftover_shuffle_bytes(
    spark: SparkSession, workload: Callable[[], object]
) -> int:
    """Return the size in bytes of the shuffle files ``workload`` leaves on disk, after a short wait for Spark's cleanup."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    workload()
    time.sleep(2)
    return sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
