"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests import brute_force
from tests.compare import rows, sql_rows, read_centres
from tests.sites import edge_case_feed
from threadlens.operators.sketches import heavy_threads
from threadlens.plans.feed import record_thread_activity
from threadlens.queries import sketches


@pytest.fixture(params=["medium_site", "odd_site"])
def site(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_scores_within_rank_error(spark, site):
    points = sql_rows(site, "SELECT x, y FROM points")
    clusters = brute_force.clusters(points, read_centres(site, "tiers"))
    actual = rows(sketches.approx_cluster_quantiles(spark, site))
    assert [row[:3] for row in actual] == [
        (key, percentile, len(clusters[key]))
        for key in sorted(clusters)
        for percentile in (25, 50, 75, 90, 99)
    ]
    for key, percentile, size, score in actual:
        scores = sorted(y for _, y in clusters[key])
        assert score in scores
        assert bisect_left(scores, score) <= (percentile / 100 + 0.001) * size
        assert bisect_right(scores, score) >= (percentile / 100 - 0.001) * size


def test_approx_distinct_threads_are_close_to_exact_counts(spark, site):
    activity_sql = """
        SELECT make_timestamp(epoch_us(changed_at))::DATE,
               CASE posting_type WHEN 1 THEN id WHEN 2 THEN parent_id END AS thread
        FROM posting_feed WHERE thread IS NOT NULL"""
    threads_by_day = defaultdict(set)
    for day, thread in sql_rows(site, activity_sql):
        threads_by_day[day].add(thread)
    actual = rows(sketches.approx_distinct_threads(spark, site))
    assert [row[0] for row in actual] == sorted(threads_by_day)
    for day, daily_count, weekly_count in actual:
        weekly_threads = set().union(
            *(threads_by_day[day - timedelta(days=lag)] for lag in range(7))
        )
        assert daily_count == pytest.approx(len(threads_by_day[day]), rel=0.03, abs=1)
        assert weekly_count == pytest.approx(len(weekly_threads), rel=0.03, abs=1)


def test_overlapping_incremental_sketch_loads_match_full_load(table, tmp_path):
    feed = edge_case_feed()
    record_thread_activity(table("posting_feed", feed[:500]), str(tmp_path / "parts"))
    incremental_df = record_thread_activity(
        table("posting_feed", feed[300:]), str(tmp_path / "parts")
    )
    full_df = record_thread_activity(
        table("posting_feed", feed), str(tmp_path / "whole")
    )
    assert rows(incremental_df) == rows(full_df)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    scattered = "id % 91 = 0"
    contiguous = "id < 1200"
    at_threshold = "id BETWEEN 2003 AND 3013"
    parent_expr = (
        f"if({scattered}, -1, if({contiguous}, -2, if({at_threshold}, -3, id)))"
    )
    answers = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "2 AS posting_type", f"{parent_expr} AS parent_id", "0 AS score"
    )
    assert answers.filter("parent_id = -3").count() == 1000
    assert rows(heavy_threads(answers, share=0.01)) == [
        (-2, 1186, 100_000),
        (-1, 1099, 100_000),
    ]
