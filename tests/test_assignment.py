"""Tests for nearest-centre assignment by column expression, in-task search and tiled join."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import assert_close, final_plan, rows
from tests.sites import INT_MAX, INT_MIN, edge_case_points
from threadlens import DataQualityError, SettingsError
from threadlens.functions import proximity
from threadlens.operators.assignment import assign, assign_to_table
from threadlens.operators.centres import centres_table
from threadlens.operators.evaluation import centre_distances

extreme_ints = st.sampled_from([INT_MIN, INT_MAX])
coordinate_strategy = st.integers(-4, 4) | extreme_ints | st.integers(INT_MIN, INT_MAX)
point_lists = st.lists(
    st.tuples(coordinate_strategy, coordinate_strategy), min_size=1, max_size=30
)


@pytest.fixture(params=["expression", "search", "tiles"])
def label(request, spark, monkeypatch):
    """Provide ``assign``, parametrised to force each assignment strategy."""
    if request.param == "tiles":
        monkeypatch.setattr("threadlens.operators.centres.MAX_CENTRES", 1)
        monkeypatch.setattr("threadlens.operators.assignment.TILE_ROWS", 7)
        return lambda points_df, centres: assign(
            points_df, centres_table(spark, centres)
        )
    if request.param == "search":
        monkeypatch.setattr("threadlens.operators.assignment.MAX_EXPRESSION_CENTRES", 0)
    return assign


def search(coords, centres, metric=proximity.SQUARED_EUCLIDEAN):
    return proximity.nearest(np.array(coords).T, np.array(centres).T, metric).tolist()


@given(point_lists, point_lists)
@settings(deadline=None, database=None, max_examples=300)
def test_search_is_exact_for_any_32_bit_coordinates(coords, centres):
    expected = [
        brute_force.nearest(point, dict(enumerate(centres))) for point in coords
    ]
    assert search(coords, centres) == expected


@pytest.mark.parametrize("metric", [proximity.MANHATTAN, proximity.SQUARED_EUCLIDEAN])
@pytest.mark.parametrize("axes", [1, 2, 3])
@pytest.mark.parametrize("extent", [20, 1_000_000])
def test_pruning_preserves_nearest_centre(metric, axes, extent):
    rng = np.random.default_rng(0)
    coords = rng.integers(-2 * extent, 2 * extent, (4000, axes))
    coords[:1500] = coords[0]
    centres = rng.integers(-extent, extent, (700, axes))
    expected = (abs(coords[:, None] - centres) ** metric).sum(axis=2).argmin(axis=1)
    assert search(coords, centres, metric) == expected.tolist()


def test_search_resolves_differences_below_double_precision():
    assert search([(INT_MAX, 9)], [(0, 1), (0, 15)]) == [1]


def test_each_strategy_is_exact_for_tied_and_distant_points(points, label):
    rng = random.Random(0)
    centres = {3 * n - 50: (rng.randint(-4, 4), rng.randint(-4, 4)) for n in range(40)}
    centres |= {100: (0, 15), 101: (700_000, 1)}
    values = [*range(-5, 6), 9, INT_MIN, INT_MAX, 2**50]
    coords = [(x, y) for x in values for y in values]
    actual = rows(label(points(coords), centres))
    assert [row[3] for row in actual] == [
        brute_force.nearest(point, centres) for point in coords
    ]
    distances = [brute_force.distance(row[1:3], centres[row[3]]) for row in actual]
    assert [row[4] for row in actual] == pytest.approx(distances, rel=1e-15)


@pytest.mark.parametrize(("count", "in_python"), [(1, False), (64, False), (65, True)])
def test_uses_arrow_only_above_expression_centre_limit(points, count, in_python):
    assigned_df = assign(
        points([(0, 0)]).repartition(2), {n: (50_000 * n, 0) for n in range(count)}
    )
    assert ("Arrow" in final_plan(assigned_df)) == in_python


def test_breaks_ties_by_lowest_centre_id(points, label):
    assigned_df = label(points([(5, 0), (1, 0)]), {9: (0, 0), -2: (10, 0), 4: (10, 0)})
    assert rows(assigned_df) == [(0, 5, 0, -2, 25.0), (1, 1, 0, 9, 1.0)]


def test_distances_are_squared_and_do_not_overflow(points):
    distances_df = centre_distances(
        points([(3, 4), (700_000, 0)]), {0: (0, 0), 1: (INT_MIN, 0)}
    )
    assert_close(
        rows(distances_df.drop("x", "y")),
        [
            (0, 0, 25.0),
            (0, 1, (2.0**31 + 3) ** 2),
            (1, 0, 4.9e11),
            (1, 1, (2.0**31 + 7e5) ** 2),
        ],
    )


@pytest.mark.parametrize("method", [assign_to_table, assign])
def test_rejects_empty_centres_table(spark, points, method):
    with pytest.raises(SettingsError, match="empty"):
        method(points([(0, 0)]), centres_table(spark, {}))


def test_rejects_centre_with_conflicting_coordinates(spark, points):
    conflicting_df = centres_table(spark, {3: (0, 0)}).union(
        centres_table(spark, {3: (0, 1)})
    )
    with pytest.raises(DataQualityError, match="centre 3"):
        assign_to_table(points([(0, 0)]), conflicting_df)


def test_falls_back_to_join_when_centres_exceed_in_memory_limit(
    spark, table, monkeypatch
):
    rng = random.Random(0)
    centres = {
        centre_id: (50_000 * rng.randrange(9), rng.randrange(40))
        for centre_id in range(200)
    }
    points_df = table("points", edge_case_points())
    expected = rows(assign(points_df, centres))
    monkeypatch.setattr("threadlens.operators.centres.MAX_CENTRES", 99)
    monkeypatch.setattr("threadlens.operators.assignment.TILE_ROWS", 30)
    assert_close(
        rows(assign_to_table(points_df, centres_table(spark, centres))), expected
    )
