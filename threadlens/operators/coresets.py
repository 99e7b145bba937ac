"""Select small, well-spread sets of points to use as initial centres or as a weighted coreset.

Initialisation is based on scalable k-means++ (Bahmani et al., 2012). Each pass samples a fixed
number of points, favouring those far from earlier samples, so rare and extreme points are covered.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, ln

from threadlens.config import DEFAULT_SEED
from threadlens.errors import SizeLimitError
from threadlens.functions.scalars import exact_sum, deterministic_uniform
from threadlens.operators.assignment import assign
from threadlens.operators.centres import MAX_CENTRES, Centres
from threadlens.operators.kmeans import ClusterSums
from threadlens.operators.points import AXES
from threadlens.runtime import cut_lineage

_PASSES = 5
_CANDIDATES_PER_CENTRE = 12
_MIN_CANDIDATES = 300
_TRIALS_PER_CENTRE = 16


def distance_weighted_sample(
    weighted_points: DataFrame,
    size: int,
    axes: Sequence[str] = AXES,
    seed: int = DEFAULT_SEED,
) -> Centres:
    """Sample up to ``size`` distinct prepared points in proportion to weight times distance."""
    if size > MAX_CENTRES:
        raise SizeLimitError(f"more than {MAX_CENTRES} sampled points")
    sample: Centres = {}
    initial_candidates = weighted_points.selectExpr("*", "1D AS distance")
    for pass_number in range(1, _PASSES + 1):
        batch_size = size * pass_number // _PASSES - len(sample)
        candidates = (
            assign(weighted_points, sample, axes) if sample else initial_candidates
        )
        # Taking the smallest exponential keys gives a weighted sample without replacement.
        sampling_key = -ln(deterministic_uniform(seed, str(pass_number), *axes)) / expr(
            "weight * distance"
        )
        batch = (
            candidates.filter("distance > 0")
            .orderBy(sampling_key, *axes)
            .select(*axes)
            .take(batch_size)
        )
        sample.update(enumerate(map(tuple, batch), start=len(sample)))
        if len(batch) < batch_size:
            break
    return sample


def distance_weighted_starts(
    weighted_points: DataFrame,
    k: int,
    starts: int,
    axes: Sequence[str] = AXES,
    seed: int = DEFAULT_SEED,
) -> list[Centres]:
    """Return ``starts`` sets of ``k`` initial centres, lowest cost first; none for empty input."""
    num_candidates = max(k * _CANDIDATES_PER_CENTRE, _MIN_CANDIDATES)
    candidates = distance_weighted_sample(weighted_points, num_candidates, axes, seed)
    if not candidates:
        return []
    cluster_sizes = ClusterSums(weighted_points, axes).sizes({0: candidates})[0]
    coords = np.array(list(candidates.values()), dtype=float)
    weights = np.array([cluster_sizes[key] for key in candidates], dtype=float)
    rng = np.random.default_rng(seed % 2**64)
    initialisations = sorted(
        _greedy_kmeans_plus_plus(coords, weights, k, rng) for _ in range(starts)
    )
    return [
        dict(enumerate(sorted(candidates[key] for key in keys)))
        for _, keys in initialisations
    ]


def _greedy_kmeans_plus_plus(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[int]]:
    """Run greedy k-means++ on the candidates and return the cost and the selected indices."""
    selected = []
    distances = np.full(len(coords), np.inf)
    costs = weights
    while len(selected) < k and costs.any():
        trials = rng.choice(len(coords), _TRIALS_PER_CENTRE, p=costs / costs.sum())
        trial_distances = np.minimum(
            distances, ((coords[trials, None] - coords) ** 2).sum(axis=2)
        )
        best_trial = (trial_distances * weights).sum(axis=1).argmin()
        selected.append(int(trials[best_trial]))
        distances = trial_distances[best_trial]
        costs = weights * distances
    return float(costs.sum()), selected


def distance_weighted_seeds(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``k`` seed questions with distinct, well-spread points and their exact inertia."""
    weighted_points = cut_lineage(
        points.groupBy(*AXES).agg(
            expr("count(*) AS weight"), expr("min(question_id) AS question_id")
        )
    )
    # Empty input has no initial centres, and any placeholder centre gives the same empty result.
    centres, *_ = distance_weighted_starts(weighted_points, k, starts=4, seed=seed) or [
        {0: (0, 0)}
    ]
    return (
        assign(weighted_points, centres)
        .groupBy("cluster_id")
        .agg(
            expr("min_by(struct(question_id, x AS cx, y AS cy), distance) AS seed"),
            exact_sum("distance").alias("cost"),
        )
        .selectExpr("cluster_id", "seed.*", "double(sum(cost) OVER ()) AS inertia")
    )


def build_coreset(
    weighted_points: DataFrame, centres: Centres, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reduce the prepared points to at most ``size`` weighted points with the same total weight.

    Each output point is the rounded mean of the points nearest to one anchor. Approximate
    ``centres`` allow all anchors to be sampled at once: one per cluster, and the rest in
    proportion to weight times distance.
    """
    sampling_key = -ln(deterministic_uniform(seed, *AXES)) / expr(
        "weight * (distance + 1)"
    )
    candidates = assign(weighted_points, centres).select(
        "cluster_id", sampling_key.alias("waiting"), *AXES
    )
    first_per_cluster = candidates.groupBy("cluster_id").agg(
        expr("min(struct(waiting, x, y)) AS first")
    )
    sampled_rows = (
        first_per_cluster.selectExpr("0D AS waiting", "first.x", "first.y")
        .union(candidates.drop("cluster_id"))
        .orderBy("waiting", *AXES)
        .take(size + len(centres))
    )
    anchors = dict(zip(range(size), dict.fromkeys(row[1:] for row in sampled_rows)))
    if not anchors:
        return weighted_points
    means = [
        F.round(exact_sum(axis) / F.sum("weight")).cast("bigint").alias(axis)
        for axis in AXES
    ]
    points_by_anchor = assign(weighted_points, anchors).groupBy("cluster_id")
    return points_by_anchor.agg(*means, expr("sum(weight) AS weight")).drop(
        "cluster_id"
    )
