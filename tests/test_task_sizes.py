"""Tests that rows per task stay bounded as tables grow, even with skew from one huge thread."""

import uuid

import pytest

from tests.compare import rows
from tests.sites import MONDAY, answer, change
from threadlens import LanguageAxis
from threadlens.operators import joins, quality
from threadlens.operators.history import cluster_history

pytestmark = pytest.mark.usefixtures("no_broadcasts")

TASK_ROWS = 1000


@pytest.fixture
def export(spark, monkeypatch):
    """Build 10,000 questions with one answer each, plus 10,000 more answers to the first."""
    monkeypatch.setattr(joins, "TASK_ROWS", TASK_ROWS, raising=False)
    return spark.range(30_000, numPartitions=2).selectExpr(
        "id",
        "if(id % 3 = 0, 1, 2) AS posting_type",
        "CASE WHEN id = 3 THEN 1L WHEN id % 3 = 0 THEN id + 1 END AS accepted_answer",
        "CASE id % 3 WHEN 1 THEN id - 1 WHEN 2 THEN 0L END AS parent_id",
        "5 AS score",
        "if(id % 3 = 0, 'Java', NULL) AS tag",
    )


def measure_max_task_shuffle_rows(spark, action):
    """Run ``action`` and return its result and the maximum shuffle records read by any task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    result = action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    max_rows = 0
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = status_store.taskList(stage_id, 0, 1000).iterator()
            while tasks.hasNext():
                metrics = tasks.next().taskMetrics().get()
                max_rows = max(max_rows, metrics.shuffleReadMetrics().recordsRead())
    return result, max_rows


def test_validation_bounds_shuffle_rows_per_task(spark, export):
    violations_df = quality.validate_postings(export.filter("id > 0"), ["Java"]).filter(
        "n_rows > 0"
    )
    actual, max_rows = measure_max_task_shuffle_rows(spark, lambda: rows(violations_df))
    assert actual == [("orphan_answer", False, 10_001, 1)]
    assert max_rows < 3.5 * TASK_ROWS


def test_accepted_link_check_bounds_shuffle_rows_per_task(spark, export):
    broken_links_df = quality.broken_accepted_links(export)
    actual, max_rows = measure_max_task_shuffle_rows(
        spark, lambda: rows(broken_links_df)
    )
    assert actual == [(3, 1, "other_thread")]
    assert max_rows < 2 * TASK_ROWS


def test_cluster_history_bounds_shuffle_rows_per_task(spark, table, export):
    feed_df = table("posting_feed", [change(1, 0, "delete", answer(4, 3, 5))])
    actual, max_rows = measure_max_task_shuffle_rows(
        spark,
        lambda: rows(cluster_history(export, feed_df, {0: (0, 0)}, LanguageAxis())),
    )
    assert actual == [(MONDAY.date(), 0, 9_999, 5, 0)]
    assert max_rows < 2 * TASK_ROWS
