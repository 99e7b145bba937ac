"""Tests for bisecting k-means, optimal tiers, seeding, coresets, silhouettes and bootstrapping."""

import random
import statistics
from collections import defaultdict

import pytest

from tests import brute_force
from tests.compare import assert_close, rows, sql_rows, read_centres
from tests.sites import INT_MAX
from threadlens.operators import kmeans
from threadlens.operators.coresets import distance_weighted_seeds
from threadlens.operators.evaluation import exemplars_and_outliers, silhouette
from threadlens.operators.points import collapse_duplicates
from threadlens.operators.stability import bootstrap_stability, resample
from threadlens.operators.tiers import optimal_tiers
from threadlens.plans.experiments import fit_on_coreset
from threadlens.queries import evaluation, fits, sql
from threadlens.runtime import create_small_dataframe
from threadlens.sources.dataset import Dataset
from threadlens.sources.versions import VersionedTable

ALL_POINTS_SQL = "SELECT x, y FROM points"


def expected_tiers(scores_by_language):
    return [
        (
            lang,
            tier,
            min(members),
            max(members),
            len(members),
            statistics.fmean(members),
        )
        for lang, scores in sorted(scores_by_language.items())
        for tier, members in enumerate(brute_force.best_tiers(scores))
    ]


def test_bisecting_kmeans_tree_matches_sequential_splits(spark, site):
    expected = sorted(brute_force.bisecting_tree_nodes(sql_rows(site, ALL_POINTS_SQL)))
    assert rows(fits.bisecting_kmeans(spark, site)) == expected


def test_optimal_tiers_match_brute_force(spark, site):
    scores = defaultdict(list)
    for lang, score in sql_rows(
        site, f"SELECT lang, y FROM {sql.select_question_points()}"
    ):
        scores[lang].append(score)
    assert_close(rows(fits.optimal_score_tiers(spark, site)), expected_tiers(scores))


@pytest.mark.parametrize("fan_out", [3, 100])
def test_optimal_tiers_handle_ties_and_extreme_values_at_any_fan_out(spark, fan_out):
    rng = random.Random(0)
    cases = [list(range(count)) * 3 for count in range(1, 30)]
    cases += [[*range(0, 7 * count, 7), INT_MAX] for count in (5, 11, 28)]
    cases += [[INT_MAX - value for value in range(count)] for count in (7, 20)]
    cases += [
        [int(rng.paretovariate(0.6)) % 9999 for _ in range(90)] for _ in range(20)
    ]
    names = [f"case {index:02d}" for index in range(len(cases))]
    values = [(index, score) for index, scores in enumerate(cases) for score in scores]
    scores_df = create_small_dataframe(
        spark, values, "lang_index BIGINT, high_score BIGINT"
    )
    actual = rows(optimal_tiers(scores_df, names, fan_out))
    assert_close(actual, expected_tiers(dict(zip(names, cases))))


def test_silhouettes_match_pairwise_brute_force(spark, site):
    scores = brute_force.silhouettes(
        sql_rows(site, ALL_POINTS_SQL), read_centres(site, "tiers")
    )
    mean = statistics.fmean(score for vals in scores.values() for score in vals)
    expected = sorted(
        (key, len(vals), statistics.fmean(vals), mean) for key, vals in scores.items()
    )
    assert_close(rows(evaluation.cluster_silhouette(spark, site)), expected)


def test_silhouette_is_zero_for_single_cluster(points):
    actual = silhouette(
        collapse_duplicates(points([(0, 0), (0, 4)])), {0: (0, 0), 1: (0, 99)}
    )
    assert rows(actual) == [(0, 2, 0.0, 0.0)]


def test_exemplars_are_ordered_by_exact_distance(points):
    distant_points = points([(INT_MAX, 1), (INT_MAX, 0), (INT_MAX, 2)])
    actual = exemplars_and_outliers(distant_points, {0: (0, 0)}, size=1)
    assert rows(actual.select("kind", "question_id")) == [
        ("exemplar", 1),
        ("outlier", 2),
    ]


def test_weighted_seeds_are_input_points_with_inertia_comparable_to_full_fit(
    spark, site
):
    seeds = rows(fits.distance_weighted_seeds(spark, site))
    point_rows = sql_rows(site, "FROM points")
    coords = [row[1:] for row in point_rows]
    centres = {row[0]: row[2:4] for row in seeds}
    assert list(centres) == list(range(45)) and len(set(centres.values())) == 45
    assert {row[1:4] for row in seeds} <= set(point_rows)
    assert {row[4] for row in seeds} == {float(brute_force.inertia(coords, centres))}
    for initial in (centres, read_centres(site, "tiers")):
        assert seeds[0][4] <= 2 * brute_force.inertia(
            coords, brute_force.fit(coords, initial)[0]
        )


def test_weighted_seeds_are_deterministic_and_capped_at_distinct_point_count(points):
    points_df = points([(x, x * x % 97) for x in range(2000)])
    seeds = rows(distance_weighted_seeds(points_df, 5))
    assert rows(distance_weighted_seeds(points_df.repartition(3), 5)) == seeds
    capped_seeds = distance_weighted_seeds(points([(0, 0), (0, 0), (3, 1)]), 5)
    assert rows(capped_seeds) == [(0, 0, 0, 0, 0.0), (1, 2, 3, 1, 0.0)]


def test_coreset_fit_is_evaluated_on_all_points(spark, site):
    actual = rows(fits.kmeans_fit_coreset(spark, site))
    coords = sql_rows(site, f"SELECT x, y FROM {sql.select_question_points()}")
    centres = {row[0]: row[1:3] for row in actual}
    members = defaultdict(list, brute_force.clusters(coords, centres))
    for cluster_id, cx, cy, size, inertia in actual:
        assert size == len(members[cluster_id])
        assert inertia == float(
            brute_force.inertia(members[cluster_id], {cluster_id: (cx, cy)})
        )
    full_fit, _ = brute_force.fit(coords, read_centres(site, "tiers"))
    assert sum(row[4] for row in actual) <= 1.25 * brute_force.inertia(coords, full_fit)


def test_small_coreset_approximates_full_fit(spark, medium_site, output):
    coords = sql_rows(medium_site, ALL_POINTS_SQL)
    initial = read_centres(medium_site, "tiers")
    actual = fit_on_coreset(
        Dataset(spark, medium_site).table("points"), initial, output, size=400
    )
    coreset = rows(VersionedTable(spark, f"{output}/summary").read())
    assert len(coreset) == 400 < len(set(coords)) / 2
    assert sum(weight for _, _, weight in coreset) == len(coords)
    full_fit, _ = brute_force.fit(coords, initial)
    assert sum(row[4] for row in rows(actual)) <= 1.25 * brute_force.inertia(
        coords, full_fit
    )


@pytest.mark.parametrize("weight", [1, 50])
def test_resampled_weights_have_a_poisson_mean_and_variance(spark, weight):
    weighted = spark.range(2000).selectExpr(
        "id AS x", "0L AS y", f"{weight}L AS weight"
    )
    resampled_weights = [row[3] for row in rows(resample(weighted, 10))]
    resampled_weights += [0] * (20_000 - len(resampled_weights))
    assert statistics.fmean(resampled_weights) == pytest.approx(weight, rel=0.03)
    assert statistics.pvariance(resampled_weights) == pytest.approx(weight, rel=0.06)


def test_bootstrap_distinguishes_stable_and_unstable_clusters(points):
    isolated_cluster = [(900_000, 5)] * 200
    uniform_points = [(0, 1000 * n) for n in range(24)]
    initial = {-1: (900_000, 0), 99: (0, -(10**8))} | {
        key: (0, key) for key in range(8)
    }
    weighted = kmeans.prepare_points(points(isolated_cluster + uniform_points))
    actual = {
        row.cluster_id: row for row in bootstrap_stability(weighted, initial).collect()
    }
    dense, empty = actual.pop(-1), actual.pop(99)
    assert (dense.n_points, dense.mean_jaccard, dense.cy_stddev, dense.stable) == (
        200,
        1.0,
        0.0,
        True,
    )
    assert (empty.n_points, empty.stable) == (0, None)
    assert not all(row.stable for row in actual.values() if row.n_points)
    assert (
        max(row.cy_high - row.cy_low for row in actual.values() if row.n_points) > 1000
    )


def test_bootstrap_reports_clusters_of_original_fit(spark, site):
    actual = evaluation.cluster_stability_bootstrap(spark, site).collect()
    coords = sql_rows(site, ALL_POINTS_SQL)
    centres, _ = brute_force.fit(coords, read_centres(site, "tiers"))
    members = brute_force.clusters(coords, centres)
    assert {row.cluster_id: (row.cx, row.cy, row.n_points) for row in actual} == {
        key: (*centre, len(members.get(key, []))) for key, centre in centres.items()
    }
    assert all(0 < row.mean_jaccard <= 1 for row in actual if row.n_points)
