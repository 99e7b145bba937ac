"""Density-based clustering (DBSCAN, Ester et al. 1996) of points with integer coordinates."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from threadlens.errors import SettingsError
from threadlens.functions.scalars import squared_distance
from threadlens.operators.components import connected_components
from threadlens.operators.joins import lookup_join
from threadlens.operators.points import AXES
from threadlens.runtime import cut_lineage


def density_clusters(
    points: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Return each question's ``n_neighbours`` within ``radius``, ``role`` and ``cluster_id``.

    A point with at least ``min_neighbours`` neighbours, including itself, is 'core'. Connected core
    points form a cluster, identified by its lowest core question id. A non-core point with a core
    neighbour is 'border' and joins the nearest one's cluster, breaking ties by the lowest cluster
    id. All other points are 'noise'.

    Points are deduplicated by coordinates, so the radius bounds the rows per neighbourhood and
    per grid cell regardless of the number of questions.
    """
    if radius < 0:
        raise SettingsError(f"the radius must not be negative, got {radius}")
    weighted_points = cut_lineage(
        points.groupBy(*AXES).agg(
            expr("count(*) AS weight"), expr("min(question_id) AS node")
        )
    )
    neighbour_counts = cut_lineage(
        _find_neighbours(weighted_points, weighted_points, radius)
        .groupBy(*AXES, "node")
        .agg(expr("sum(other.weight) AS n_neighbours"))
    )
    is_core = f"n_neighbours >= {min_neighbours}"
    core_points = neighbour_counts.filter(is_core)
    edges = _find_neighbours(core_points, core_points, radius).filter(
        "node > other.node"
    )
    components = connected_components(
        edges.selectExpr("node", "other.node AS other_node")
    )
    core_labels = core_points.join(components, "node", "left").selectExpr(
        *AXES, "coalesce(component, node) AS cluster_id"
    )
    # A core point is its own nearest core point, so one lookup labels both core and border points.
    nearest_cluster = (
        _find_neighbours(neighbour_counts, core_labels, radius)
        .groupBy(*AXES)
        .agg(expr("min(struct(distance, other.cluster_id)).cluster_id AS cluster_id"))
    )
    role_expr = f"CASE WHEN {is_core} THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END"
    labels = cut_lineage(
        neighbour_counts.join(nearest_cluster, list(AXES), "left").drop("node")
    )
    return lookup_join(points, labels, AXES).selectExpr(
        "question_id", "n_neighbours", f"{role_expr} AS role", "cluster_id"
    )


def _find_neighbours(
    points: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Join each point to every ``other`` within ``radius`` in its own and adjacent grid cells."""
    cell_width = max(math.floor(radius), 1)
    candidates = candidates.select(*AXES, struct("*").alias("other"))
    for axis in AXES:
        cell = f"({axis} - pmod({axis}, {cell_width})) div {cell_width}"
        points = points.selectExpr("*", f"{cell} AS cell_{axis}")
        candidates = candidates.selectExpr(
            "*", f"explode(sequence({cell} - 1, {cell} + 1)) AS cell_{axis}"
        )
    return (
        points.join(candidates.drop(*AXES), [f"cell_{axis}" for axis in AXES])
        .withColumn("distance", squared_distance("x", "y", "other.x", "other.y"))
        .filter(col("distance") <= radius**2)
    )
