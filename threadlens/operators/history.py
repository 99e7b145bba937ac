"""Compute end-of-day cluster statistics from a change feed.

Daily snapshots of the postings are never rebuilt. Each posting version has a validity interval,
and a thread's point is computed only on days when one of its intervals starts or ends. An
unchanged thread therefore costs one row regardless of the length of the history. Daily statistics
are then aggregated from the transitions between distinct coordinates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_date

from threadlens.config import LanguageAxis
from threadlens.functions.languages import language_index_from_rank
from threadlens.functions.scalars import utc_day
from threadlens.operators.centres import Centres
from threadlens.operators.changes import (
    OLD_AND_NEW_AXES,
    assign_old_and_new_clusters,
    latest_changes,
)
from threadlens.operators.joins import (
    find_hot_keys,
    repartition_and_group,
    hot_key_condition,
    lookup_join,
    estimate_num_tasks,
)
from threadlens.operators.points import AXES, collapse_duplicates, thread_contributions
from threadlens.operators.ranking import (
    with_cumulative_sums,
    median_from_cumulative_sums,
)
from threadlens.runtime import materialise_for_reuse, materialise_to_parquet


def cluster_history(
    postings: DataFrame, feed: DataFrame, centres: Centres, axis: LanguageAxis
) -> DataFrame:
    """Return statistics per non-empty cluster and UTC ``day``, including days without changes.

    The statistics are ``cluster_size``, the exact ``median_score``, and ``n_entered``: the number
    of questions that were not in the cluster on the previous day.
    """
    dated_feed = feed.withColumn("day", unix_date(utc_day("changed_at")))
    daily_changes = materialise_to_parquet(
        repartition_and_group(
            dated_feed,
            ["id"],
            estimate_num_tasks(feed),
            lambda df: latest_changes(df, ["day"]),
        )
    )
    first_day, last_day = daily_changes.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), -1)"
    ).first()
    intervals = _build_validity_intervals(
        postings, daily_changes, axis, first_day - 1, last_day + 1
    )
    transitions = collapse_duplicates(
        _daily_point_changes(intervals, axis, last_day), ["day", *OLD_AND_NEW_AXES]
    )
    daily_deltas = materialise_for_reuse(
        assign_old_and_new_clusters(transitions, centres)
        .selectExpr(
            "day",
            "stack(2, old_cluster_id, old_y, -weight, 0L, new_cluster_id, y, weight,"
            " if(old_cluster_id <=> new_cluster_id, 0, weight))"
            " AS (cluster_id, y, weight, entered)",
        )
        .filter("cluster_id IS NOT NULL")
        .groupBy("day", "cluster_id", "y")
        .agg(expr("sum(weight) AS weight"), expr("sum(entered) AS entered"))
    )
    keys = ["today", "cluster_id"]
    histograms = (
        daily_deltas.selectExpr("*", f"explode(sequence(day, {last_day})) AS today")
        .filter(f"today >= {first_day}")
        .groupBy(*keys, "y")
        .agg(
            expr("sum(weight) AS weight"),
            expr("sum(if(day = today, entered, 0)) AS entered"),
        )
        .filter("weight > 0")
    )
    return (
        with_cumulative_sums(histograms, keys, "y")
        .groupBy(*keys)
        .agg(
            expr("sum(weight) AS cluster_size"),
            median_from_cumulative_sums("y").alias("median_score"),
            expr("sum(entered) AS n_entered"),
        )
        .selectExpr("date_from_unix_date(today) AS day", "* EXCEPT (today)")
    )


def _build_validity_intervals(
    postings: DataFrame,
    daily_changes: DataFrame,
    axis: LanguageAxis,
    start_day: int,
    end_day: int,
) -> DataFrame:
    """Return thread contributions valid from day ``since`` (inclusive) to ``until`` (exclusive).

    The result is partitioned by thread, with enough partitions to bound the data per task. Hot
    threads are pre-aggregated by interval before repartitioning to limit skew.
    """
    num_tasks = estimate_num_tasks(postings, daily_changes)
    columns = ("question_id", "tag_rank", "floored_score")
    changes_by_id = daily_changes.repartition(estimate_num_tasks(daily_changes), "id")
    first_changes = materialise_to_parquet(
        changes_by_id.groupBy("id").agg(expr("min(day) AS until"))
    )
    baseline = thread_contributions(postings, axis.languages).select("id", *columns)
    change_intervals = changes_by_id.selectExpr(
        "*", "lead(day) OVER (PARTITION BY id ORDER BY day) AS until"
    )
    upserts = thread_contributions(
        change_intervals.filter("NOT deleted"), axis.languages
    )
    thread_ids = baseline.select("question_id").union(upserts.select("question_id"))
    hot_keys = find_hot_keys(thread_ids, ["question_id"])

    def select_versions(condition: Column) -> DataFrame:
        return (
            lookup_join(
                baseline.filter(condition), first_changes, ["id"], "left", num_tasks
            )
            .selectExpr(*columns, f"{start_day} AS since", "until")
            .union(upserts.filter(condition).select(*columns, "day", "until"))
            .fillna(end_day, ["until"])
        )

    def aggregate_by_interval(df: DataFrame) -> DataFrame:
        return df.groupBy("question_id", "since", "until").agg(
            expr("min(tag_rank) AS tag_rank"),
            expr("max(floored_score) AS floored_score"),
        )

    is_hot_key = expr(hot_key_condition(["question_id"], hot_keys))
    versions = select_versions(~is_hot_key)
    if hot_keys:
        versions = versions.unionByName(
            aggregate_by_interval(select_versions(is_hot_key))
        )
    return aggregate_by_interval(versions.repartition(num_tasks, "question_id"))


def _daily_point_changes(
    intervals: DataFrame, axis: LanguageAxis, last_day: int
) -> DataFrame:
    """Return each thread's old and new point (null if absent) for every ``day`` it may change."""
    window = "PARTITION BY question_id"
    boundary_days = f"array_union(collect_set(since) OVER ({window}), collect_set(until) OVER ({window}))"
    days_in_interval = (
        f"filter(days, day -> day BETWEEN since AND least(until, {last_day}))"
    )
    return (
        intervals.selectExpr("*", f"{boundary_days} AS days")
        .selectExpr("*", f"explode({days_in_interval}) AS day")
        .groupBy("question_id", "day")
        .agg(
            expr("min(tag_rank) FILTER (WHERE day < until) AS tag_rank"),
            expr("max(floored_score) FILTER (WHERE day < until) AS score"),
        )
        .withColumn("lang_index", language_index_from_rank("tag_rank", axis.languages))
        .selectExpr(
            "question_id",
            "day",
            f"if(score IS NULL, NULL, lang_index * {axis.spread}) AS x",
            "if(lang_index IS NULL, NULL, score) AS y",
        )
        .selectExpr(
            "*", *(f"lag({a}) OVER ({window} ORDER BY day) AS old_{a}" for a in AXES)
        )
    )
