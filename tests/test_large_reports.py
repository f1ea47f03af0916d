"""Tests that reports scale the task count for sales deduplication with input size."""

import pytest

from tests.support import rows_of, settings
from tillhouse.plans.catalog import QUERIES
from tillhouse.sources.tables import read_table
from tillhouse.storage import files, sizing

REPORTS = [
    "category_moving_revenue",
    "employee_monthly_rank",
    "revenue_trend",
    "category_revenue",
    "hot_products",
    "region_revenue",
    "top_cities",
    "top_products_per_city",
    "sales_summary",
    "segment_category_revenue",
    "dashboard_refresh",
]


@pytest.mark.parametrize(
    ("name", "broadcast_limit"),
    [(REPORTS[0], "10m"), *[(name, "-1") for name in REPORTS]],
)
def test_task_count_scales_with_input_size(
    spark, edge_dir, monkeypatch, name, broadcast_limit
):
    sc = spark.sparkContext
    job_group = f"{name} {broadcast_limit}"
    expected = rows_of(QUERIES[name](spark, edge_dir))
    num_tasks = sc.defaultParallelism + 11
    input_bytes = files.estimate_input_bytes(read_table(spark, edge_dir, "raw_sales"))
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", input_bytes / num_tasks)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
            assert rows_of(QUERIES[name](spark, edge_dir)) == expected
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert num_tasks in {stage.numTasks for stage in stages if stage}
