"""Approximate aggregations in bounded memory, built on Spark's mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadlens.functions.scalars import utc_day
from threadlens.operators.assignment import assign
from threadlens.operators.centres import Centres
from threadlens.operators.joins import lookup_join
from threadlens.operators.points import AXES
from threadlens.operators.threads import THREAD_ID, THREAD_KEY, select_answers
from threadlens.runtime import cut_lineage

# 2**15 registers: 16 KB per sketch and a standard error near 0.6%.
_HLL_PRECISION = 15
_SKETCH_GROUPS = 64


def cluster_quantiles(
    points: DataFrame,
    centres: Centres,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute approximate score percentiles, with one row per cluster and percentile.

    ``rank_error`` is the maximum rank error as a fraction of the cluster size.
    """
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    quantiles_expr = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    return (
        assign(points.select(*AXES), centres)
        .groupBy("cluster_id")
        .agg(
            expr("count(*) AS n_points"),
            expr(
                f"percentile_approx(y, {quantiles_expr}, {math.ceil(1 / rank_error)}) AS scores"
            ),
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays({percentiles_expr}, scores)) AS (percent, score)",
        )
        .select("cluster_id", "percent", "n_points", "score")
    )


def daily_thread_sketches(change_feed: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of changed thread ids per UTC day."""
    return (
        change_feed.select(
            utc_day("changed_at").alias("day"), expr(f"{THREAD_ID} AS question_id")
        )
        .filter("question_id IS NOT NULL")
        .groupBy("day")
        .agg(expr(f"hll_sketch_agg(question_id, {_HLL_PRECISION}) AS sketch"))
    )


def active_threads(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct thread counts by merging daily sketches.

    A day may have several sketches, e.g. when late-arriving changes were processed in a later load.
    """
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(expr("date_add(day, age) AS day"))
        .agg(
            expr("any(age = 0) AS active"),
            expr("hll_union_agg(if(age = 0, sketch, NULL)) AS own_day"),
            expr("hll_union_agg(sketch) AS week"),
        )
        .filter("active")
        .selectExpr(
            "day",
            "hll_sketch_estimate(own_day) AS threads_day",
            "hll_sketch_estimate(week) AS threads_week",
        )
    )


def heavy_threads(postings: DataFrame, share: float = 0.0004) -> DataFrame:
    """Find heavy hitters: parent ids that account for more than ``share`` of all answer rows.

    A global heavy hitter is also a heavy hitter in at least one group of input partitions, so
    that group's frequent-items sketch is guaranteed to retain it. A second scan counts only these
    candidates, so the reported counts are exact and no shuffle grows with the number of threads.
    """
    answers = select_answers(postings).select("question_id")
    top_k_expr = (
        f"approx_top_k(question_id, {math.ceil(2 / share)}, {math.ceil(8 / share)})"
    )
    candidates_df = (
        answers.selectExpr("*", f"spark_partition_id() % {_SKETCH_GROUPS} AS part")
        .groupBy("part")
        .agg(expr(f"{top_k_expr} AS frequent"))
        .selectExpr("explode(frequent.item) AS question_id")
        .distinct()
        .selectExpr("question_id", "question_id AS parent_id")
    )
    # Unmatched answers are grouped under a null parent_id so they still count towards the total.
    return (
        lookup_join(answers, cut_lineage(candidates_df), THREAD_KEY, "left")
        .groupBy("parent_id")
        .agg(expr("count(*) AS answer_rows"))
        .selectExpr("*", "sum(answer_rows) OVER () AS total_answers")
        .filter(f"parent_id IS NOT NULL AND answer_rows > {share}BD * total_answers")
    )
