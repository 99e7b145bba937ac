"""Queries for point-to-centre distances, cluster assignment and a single k-means update."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import updates
from threadlens.operators.assignment import assign, assign_to_table
from threadlens.operators.evaluation import centre_distances
from threadlens.operators.points import collapse_duplicates
from threadlens.queries import sql
from threadlens.sources.dataset import Dataset

_LABEL_COLUMNS = ("question_id", "cluster_id", "distance")


def point_centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance from each point to each 'coarse' centre."""
    dataset = Dataset(spark, data_dir)
    return centre_distances(dataset.table("points"), dataset.centres("coarse")).select(
        *_LABEL_COLUMNS
    )


POINT_CENTRE_DISTANCES_SQL = f"""
SELECT question_id, cluster_id, ({sql.SQUARED_DISTANCE_SQL})::DOUBLE AS distance
FROM {sql.cross_join_runs("points", sql.centres("coarse"))} JOIN {sql.centres("coarse")} USING (run)
"""


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct coordinate's weight and squared distance to each 'tiers' centre."""
    dataset = Dataset(spark, data_dir)
    return centre_distances(
        collapse_duplicates(dataset.table("points")), dataset.centres("tiers")
    )


COORDINATE_DISTANCES_SQL = f"""
WITH places AS (SELECT x, y, count(*) AS weight FROM points GROUP BY x, y)
SELECT x, y, weight, cluster_id, ({sql.SQUARED_DISTANCE_SQL})::DOUBLE AS distance
FROM {sql.cross_join_runs("places", sql.centres("tiers"))} JOIN {sql.centres("tiers")} USING (run)
"""


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest 'tiers' centre and include the squared distance."""
    dataset = Dataset(spark, data_dir)
    return assign_to_table(
        dataset.table("points"), dataset.centre_table("tiers")
    ).select(*_LABEL_COLUMNS)


ASSIGN_CLUSTERS_SQL = f"""
SELECT question_id, cluster_id, distance::DOUBLE AS distance
FROM {sql.nearest("points", sql.centres("tiers"))}
"""


def assign_clusters_large_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its exact nearest neighbour among the thousands of 'fine' centres."""
    dataset = Dataset(spark, data_dir)
    return assign_to_table(
        dataset.table("points"), dataset.centre_table("fine")
    ).select(*_LABEL_COLUMNS)


ASSIGN_CLUSTERS_LARGE_K_SQL = f"""
SELECT question_id, cluster_id, distance::DOUBLE AS distance
FROM {sql.nearest("points", sql.centres("fine"))}
"""


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and truncated mean of each non-empty cluster for the 'coarse' centres."""
    dataset = Dataset(spark, data_dir)
    return updates.cluster_means(
        assign(collapse_duplicates(dataset.table("points")), dataset.centres("coarse"))
    )


CLUSTER_MEANS_SQL = f"""
SELECT cluster_id, count(*) AS n_points,
       (sum(x) // count(*))::BIGINT AS cx, (sum(y) // count(*))::BIGINT AS cy
FROM {sql.nearest("points", sql.centres("coarse"))} GROUP BY cluster_id
"""


def carry_forward_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the 'coarse' centres to their cluster means, leaving empty clusters unchanged."""
    old_centres = Dataset(spark, data_dir).centre_table("coarse")
    return updates.carry_forward(old_centres, cluster_means(spark, data_dir))


CARRY_FORWARD_CENTROIDS_SQL = f"""
SELECT cluster_id, old.cx AS old_cx, old.cy AS old_cy, coalesce(n_points, 0) AS n_points,
       coalesce(mean.cx, old.cx) AS cx, coalesce(mean.cy, old.cy) AS cy
FROM {sql.centres("coarse")} AS old LEFT JOIN ({CLUSTER_MEANS_SQL}) AS mean USING (cluster_id)
"""


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from the 'coarse' centres; return per-centre movement and total shift."""
    dataset = Dataset(spark, data_dir)
    return updates.kmeans_step(dataset.table("points"), dataset.centres("coarse"))


KMEANS_STEP_SQL = f"""
SELECT *, sum(move) OVER () AS shift, shift < 20 AS converged
FROM (SELECT *, (cx - old_cx) ** 2 + (cy - old_cy) ** 2 AS move
      FROM ({CARRY_FORWARD_CENTROIDS_SQL}))
"""


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total shift and convergence flag for one 'coarse' centre update."""
    new_centres = carry_forward_centroids(spark, data_dir).select(
        "cluster_id", "cx", "cy"
    )
    return updates.centroid_shift(
        Dataset(spark, data_dir).centre_table("coarse"), new_centres
    )


CENTROID_SHIFT_SQL = f"""
SELECT count(*) AS n_centres, shift, converged FROM ({KMEANS_STEP_SQL}) GROUP BY ALL
"""
