"""Tests for physical plan scalability: scans, shuffles, pushdown and partial group limits."""

import re
import uuid

import pytest

from tests.compare import final_plan
from threadlens import LanguageAxis
from threadlens.operators import kmeans, run_settings
from threadlens.operators.points import build_points
from threadlens.queries import (
    assignment,
    dumps,
    evaluation,
    fits,
    languages,
    points,
    quality,
    summaries,
    threads,
)
from threadlens.sources.dataset import Dataset
from threadlens.sources.replay import compute_range_bucket, replay_as_stream

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def count_shuffles(plan):
    return len(re.findall(r"[-+:] Exchange ", plan))


def count_spark_jobs(spark, action):
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_build_points_uses_one_pruned_scan_and_one_shuffle(spark, small_site):
    plan = final_plan(
        build_points(Dataset(spark, small_site).table("postings"), LanguageAxis())
    )
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert (
        "partial_min" in plan and "PushedFilters: [Or(EqualTo(posting_type,1)" in plan
    )
    assert not re.search("accepted_answer|SortAggregate|Join|EvalPython|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        dumps.parse_postings,
        assignment.assign_clusters_large_k,
        assignment.point_centre_distances,
    ],
)
def test_row_level_queries_avoid_shuffles_and_joins(spark, small_site, query):
    assert not re.search("Exchange|Join", final_plan(query(spark, small_site)))


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (dumps.dump_line_accounting, 1),
        (quality.validate_postings, 1),
        (languages.language_answer_profile, 1),
        (points.vectorize, 1),
        (evaluation.compare_clusterings, 1),
        (threads.question_high_scores, 2),
        (threads.thread_size_profile, 2),
        (threads.top_answers_per_question, 2),
    ],
)
def test_plan_branches_reuse_scans(spark, small_site, query, scans):
    plan = final_plan(query(spark, small_site))
    assert plan.count("FileScan") == scans
    assert not re.search("Cartesian|NestedLoop", plan)


def test_cluster_summary_assigns_once_and_limits_shuffles(spark, small_site):
    plan = final_plan(summaries.cluster_summary(spark, small_site))
    assert (
        not re.search("FileScan|Arrow|Cartesian|NestedLoop", plan)
        and count_shuffles(plan) <= 3
    )


def test_high_score_uses_partial_aggregation(spark, small_site):
    plan = final_plan(threads.high_score(spark, small_site))
    assert not re.search("Window|collect_list|Generate", plan) and "partial_max" in plan


def test_small_k_assignment_avoids_shuffles_joins_and_udfs(spark, small_site):
    plan = final_plan(assignment.assign_clusters(spark, small_site))
    assert not re.search("Exchange|Join|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query", [evaluation.cluster_silhouette, evaluation.cluster_compactness]
)
def test_cluster_metrics_avoid_explode_and_collect_list(spark, small_site, query):
    assert not re.search("Generate|collect_list", final_plan(query(spark, small_site)))


def test_seed_sample_join_is_keyed_by_seeding_and_magnitude(
    spark, small_site, monkeypatch
):
    monkeypatch.setattr(run_settings, "cut_lineage", lambda df: df)
    plan = final_plan(points.seed_centroids(spark, small_site))
    assert re.search(r"Join.* \[seeding#\d+, digits#", plan)


def test_coreset_fit_runs_fewer_jobs_than_full_fit(spark, medium_site):
    coreset_jobs, full_fit_jobs = (
        count_spark_jobs(spark, lambda query=query: query(spark, medium_site).collect())
        for query in (fits.kmeans_fit_coreset, fits.kmeans_fit)
    )
    assert coreset_jobs < full_fit_jobs


def test_replay_scans_once_for_bounds_and_once_to_copy(spark, small_site, output):
    df = Dataset(spark, small_site).table("points")

    def run_replay():
        assert (
            len(
                list(
                    replay_as_stream(
                        df, compute_range_bucket(df, "question_id", 6), output
                    )
                )
            )
            == 6
        )

    assert count_spark_jobs(spark, run_replay) == 2


def test_prepare_points_truncates_lineage_with_checkpoint(spark, small_site):
    weighted = kmeans.prepare_points(Dataset(spark, small_site).table("points"))
    lineage = weighted.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "FileScanRDD" not in lineage


def test_lines_are_split_once(spark, small_site):
    assert final_plan(dumps.parse_postings(spark, small_site)).count("split(") == 1


@pytest.mark.parametrize(
    "query",
    [threads.top_answers_per_question, evaluation.cluster_exemplars_and_outliers],
)
def test_top_n_applies_group_limit_before_shuffle(spark, odd_site, query):
    assert re.search("WindowGroupLimit.*Partial", final_plan(query(spark, odd_site)))


@pytest.mark.parametrize(
    "query",
    [threads.join_answers, threads.accepted_versus_best, quality.orphan_answers],
)
def test_answer_joins_are_salted(spark, medium_site, query):
    assert re.search(
        r"hashpartitioning\(\S+, \w+_salt", final_plan(query(spark, medium_site))
    )
