"""Metrics for evaluating how well a set of centres fits the points."""

import json
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, from_json, inline, lit

from threadlens.errors import SettingsError
from threadlens.functions.proximity import silhouette_batches
from threadlens.functions.scalars import (
    exact_squared_distance,
    exact_sum,
    squared_distance,
)
from threadlens.operators.assignment import assign, assign_runs
from threadlens.operators.centres import MAX_CENTRES, Centres, centres_table
from threadlens.operators.points import AXES
from threadlens.operators.ranking import top_per_group
from threadlens.runtime import collect_bounded, cut_lineage

_TERMS_PER_TASK = 10_000_000


def _struct_array_literal(records: list[dict], schema: str) -> Column:
    """Build an array of structs that is constant-folded into one literal regardless of its size."""
    return from_json(lit(json.dumps(records)), f"ARRAY<STRUCT<{schema}>>")


def centre_distances(points: DataFrame, centres: Centres) -> DataFrame:
    """Return one row per point and centre with their squared ``distance``, without a join."""
    records = [
        {"cluster_id": cluster_id, "cx": cx, "cy": cy}
        for cluster_id, (cx, cy) in centres.items()
    ]
    exploded_centres = inline(
        _struct_array_literal(records, "cluster_id BIGINT, cx BIGINT, cy BIGINT")
    )
    return points.select("*", exploded_centres).select(
        *points.columns,
        "cluster_id",
        squared_distance("x", "y", "cx", "cy").alias("distance"),
    )


def inertia(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the point count, cluster count and inertia per group of weighted, assigned points."""
    return labelled.groupBy(*keys).agg(
        expr("sum(weight) AS n_points"),
        expr("int(count(DISTINCT cluster_id)) AS n_clusters"),
        exact_sum("distance").cast("double").alias("inertia"),
    )


def compactness(weighted_points: DataFrame, centres: Centres) -> DataFrame:
    """Return dispersion statistics and the Davies-Bouldin ``overlap`` of each non-empty cluster."""
    spark = weighted_points.sparkSession
    cluster_stats = (
        assign(weighted_points, centres)
        .groupBy("cluster_id")
        .agg(
            expr("sum(weight) AS n_points"),
            expr("min(y) AS min_y"),
            expr("max(y) AS max_y"),
            exact_sum("distance").cast("double").alias("inertia"),
            expr("sum(sqrt(distance) * weight) / sum(weight) AS mean_distance"),
            expr("sqrt(max(distance)) AS radius"),
        )
    )
    stats_with_centres = cut_lineage(
        cluster_stats.join(centres_table(spark, centres), "cluster_id")
    )
    clusters = [
        row.asDict()
        for row in stats_with_centres.select("cx", "cy", "mean_distance").collect()
    ]
    # Non-empty clusters never share a centre, so only a cluster's own entry divides by zero.
    overlap_expr = "try_divide(mean_distance + other.mean_distance, hypot(cx - other.cx, cy - other.cy))"
    return (
        stats_with_centres.repartition(
            len(clusters) ** 2 // _TERMS_PER_TASK + 1, "cluster_id"
        )
        .withColumn(
            "clusters",
            _struct_array_literal(
                clusters, "cx BIGINT, cy BIGINT, mean_distance DOUBLE"
            ),
        )
        .selectExpr(
            *cluster_stats.columns,
            f"array_max(transform(clusters, other -> {overlap_expr})) AS overlap",
        )
    )


def silhouette(weighted_points: DataFrame, centres: Centres) -> DataFrame:
    """Return the mean silhouette score per cluster and overall, using squared distance.

    A point's mean squared distance to a cluster equals its squared distance to the cluster's
    mean plus the cluster's variance, so two passes replace computing all pairwise distances.
    """
    labelled = cut_lineage(assign(weighted_points, centres))
    score_fn = partial(silhouette_batches, *_compute_cluster_moments(labelled))
    return (
        labelled.mapInArrow(
            score_fn, "cluster_id BIGINT, weight BIGINT, silhouette DOUBLE"
        )
        .groupBy("cluster_id")
        .agg(
            expr("sum(weight) AS n_points"), expr("sum(weight * silhouette) AS summed")
        )
        .selectExpr(
            "cluster_id",
            "n_points",
            "summed / n_points AS silhouette",
            "sum(summed) OVER () / sum(n_points) OVER () AS overall_silhouette",
        )
    )


def _compute_cluster_moments(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cluster ids and each cluster's size, mean and variance.

    Exact sums avoid catastrophic cancellation.
    """
    sums = labelled.groupBy("cluster_id").agg(
        F.sum("weight"),
        exact_sum("x"),
        exact_sum("y"),
        exact_sum("x * x") + exact_sum("y * y"),
    )
    moments = {}
    for cluster_id, n, *totals in sorted(
        collect_bounded(sums, MAX_CENTRES, "clusters")
    ):
        mean_x, mean_y, mean_square = (Fraction(int(total), n) for total in totals)
        moments[cluster_id] = (
            n,
            mean_x,
            mean_y,
            mean_square - mean_x * mean_x - mean_y * mean_y,
        )
    return (
        np.array(list(moments)),
        np.array(list(moments.values()), float).reshape(-1, 4).T,
    )


def exemplars_and_outliers(
    points: DataFrame, centres: Centres, size: int = 5
) -> DataFrame:
    """Return each cluster's nearest and farthest questions, breaking ties by the lowest id."""
    # Only the lowest ids at each coordinate can be selected, so skip assigning the rest.
    candidates = top_per_group(points, AXES, ["question_id"], size).drop("place")
    candidates_by_kind = (
        assign(candidates, centres)
        .join(broadcast(centres_table(points.sparkSession, centres)), "cluster_id")
        .selectExpr("*", "stack(2, 'exemplar', 1, 'outlier', -1) AS (kind, direction)")
    )
    order_by = [
        f"direction * {exact_squared_distance('x', 'y', 'cx', 'cy')}",
        "question_id",
    ]
    top_questions = top_per_group(
        candidates_by_kind, ["cluster_id", "kind"], order_by, size
    )
    return top_questions.select(
        "cluster_id", "kind", "place", "question_id", "distance"
    )


def compare_clusterings(
    weighted_points: DataFrame, centre_sets: Mapping[str, Centres]
) -> DataFrame:
    """Compute the adjusted Rand index for each pair of centre sets from their contingency table."""
    if len(centre_sets) < 2:
        raise SettingsError("comparing clusterings takes at least two sets of centres")
    names = sorted(centre_sets)
    pairs = [
        {"set_a": names[a], "set_b": names[b], "run_a": a, "run_b": b}
        for a, b in combinations(range(len(names)), 2)
    ]
    label_exprs = ", ".join(
        f"max(cluster_id) FILTER (WHERE run = {run})" for run in range(len(names))
    )
    pair_keys = ["set_a", "set_b"]
    grouping_sets = [
        pair_keys + label_cols for label_cols in (["a", "b"], ["a"], ["b"], [])
    ]
    pair_counts = (
        assign_runs(
            weighted_points, {run: centre_sets[name] for run, name in enumerate(names)}
        )
        .groupBy(*AXES, "weight")
        .agg(expr(f"array({label_exprs}) AS labels"))
        .select(
            "*",
            inline(
                _struct_array_literal(
                    pairs, "set_a STRING, set_b STRING, run_a INT, run_b INT"
                )
            ),
        )
        .selectExpr(*pair_keys, "labels[run_a] AS a", "labels[run_b] AS b", "weight")
        .groupingSets(grouping_sets, *pair_keys, "a", "b")
        .agg(
            expr(
                "cast(sum(weight) AS DECIMAL(19, 0)) * (sum(weight) - 1) AS ordered_pairs"
            )
        )
    )
    # The in_* columns count the pairs of points that share a cluster in a, in b or in both. They
    # are subtracted as exact decimals, then multiplied as doubles to avoid overflow.
    agreement = "double(in_both) * (all_pairs - in_a - in_b + in_both)"
    disagreement = "double(in_a - in_both) * (in_b - in_both)"
    denominator = (
        "double(in_a) * (all_pairs - in_b) + double(in_b) * (all_pairs - in_a)"
    )
    return (
        pair_counts.groupBy(*pair_keys)
        .agg(
            expr("count_if(a IS NOT NULL AND b IS NOT NULL) AS n_cells"),
            expr(
                "sum(ordered_pairs) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS in_both"
            ),
            expr(
                "sum(ordered_pairs) FILTER (WHERE a IS NOT NULL AND b IS NULL) AS in_a"
            ),
            expr(
                "sum(ordered_pairs) FILTER (WHERE a IS NULL AND b IS NOT NULL) AS in_b"
            ),
            expr(
                "sum(ordered_pairs) FILTER (WHERE a IS NULL AND b IS NULL) AS all_pairs"
            ),
        )
        .selectExpr(
            *pair_keys,
            "n_cells",
            f"coalesce(try_divide(2 * ({agreement} - {disagreement}), {denominator}), 1) AS adjusted_rand",
        )
    )
