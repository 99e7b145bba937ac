"""Tests for connected components and density clustering against brute-force references."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests import brute_force
from tests.compare import rows, sql_rows
from threadlens.operators.components import connected_components
from threadlens.operators.density import density_clusters
from threadlens.queries import fits
from threadlens.runtime import create_small_dataframe


def expected_clusters(points, radius, min_neighbours):
    weights = Counter(point[1:] for point in points)
    min_ids = {point[1:]: point[0] for point in sorted(points, reverse=True)}
    nearby = {
        a: [b for b in weights if brute_force.distance(a, b) <= radius**2]
        for a in weights
    }
    counts = {coord: sum(map(weights.get, others)) for coord, others in nearby.items()}
    cores = {
        a: [b for b in others if counts[b] >= min_neighbours]
        for a, others in nearby.items()
    }
    labels = brute_force.components(
        (min_ids[a], min_ids[b])
        for a, others in cores.items()
        if a in others
        for b in others
    )

    def classify_point(coord):
        if not cores[coord]:
            return "noise", None
        _, label = min(
            (brute_force.distance(coord, b), labels[min_ids[b]]) for b in cores[coord]
        )
        return "core" if coord in cores[coord] else "border", label

    return sorted(
        (point_id, counts[x, y], *classify_point((x, y))) for point_id, x, y in points
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(300)), *pairwise(rng.sample(range(1000, 1300), 300))]
    edges += [(5000, leaf) for leaf in range(2000, 2500)] + [(7, 7), (3, 2), (-1, -1)]
    edges += [
        (rng.randrange(9000, 9400), rng.randrange(9000, 9400)) for _ in range(250)
    ]
    actual = rows(
        connected_components(create_small_dataframe(spark, edges, "a BIGINT, b BIGINT"))
    )
    expected = brute_force.components(edges).items()
    assert actual == sorted(
        (node, min_id) for node, min_id in expected if node != min_id
    )


def test_density_clusters_query_matches_brute_force(spark, site):
    expected = expected_clusters(sql_rows(site, "FROM points"), 3, 10)
    assert rows(fits.density_clusters(spark, site)) == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_density_clusters_handle_negative_coordinates_and_fractional_radius(table):
    rng = random.Random(1)
    random_points = [
        (key, rng.randint(-25, 25), rng.randint(-25, 25)) for key in range(500)
    ]
    expected = expected_clusters(random_points, 2.5, 6)
    assert {role for _, _, role, _ in expected} == {"core", "border", "noise"}
    assert rows(density_clusters(table("points", random_points), 2.5, 6)) == expected


def test_shared_border_point_gets_lower_cluster_id_without_merging_clusters(points):
    coords = [(0, 2), (0, 2), (0, 1), (0, 0), (0, -1), (0, -2), (0, -2)]
    actual = rows(density_clusters(points(coords), radius=1, min_neighbours=4))
    assert actual[2:5] == [(2, 4, "core", 2), (3, 3, "border", 2), (4, 4, "core", 4)]
