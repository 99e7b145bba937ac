"""Evaluation metrics for the clusters defined by a given set of centroids."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import evaluation, kmeans
from threadlens.operators.centres import collect_centre_sets
from threadlens.operators.points import collapse_duplicates
from threadlens.operators.stability import bootstrap_stability
from threadlens.queries import sql
from threadlens.sources.dataset import Dataset

_TIER_ASSIGNMENTS = sql.nearest("points", sql.centres("tiers"))


def cluster_compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compactness and separation metrics for each 'tiers' cluster."""
    data = Dataset(spark, data_dir)
    return evaluation.compactness(
        collapse_duplicates(data.table("points")), data.centres("tiers")
    )


CLUSTER_COMPACTNESS_SQL = f"""
WITH clusters AS (
    SELECT cluster_id, cx, cy, count(*) AS n_points, min(y) AS min_y, max(y) AS max_y,
           sum(distance)::DOUBLE AS inertia, avg(sqrt(distance)) AS mean_distance,
           max(sqrt(distance)) AS radius
    FROM {_TIER_ASSIGNMENTS} GROUP BY ALL)
SELECT * EXCLUDE (cx, cy),
       (SELECT max((a.mean_distance + b.mean_distance)
                   / sqrt((a.cx - b.cx) ** 2 + (a.cy - b.cy) ** 2))
        FROM clusters b WHERE b.cluster_id <> a.cluster_id) AS overlap
FROM clusters a
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each 'tiers' cluster and of the overall clustering."""
    data = Dataset(spark, data_dir)
    return evaluation.silhouette(
        collapse_duplicates(data.table("points")), data.centres("tiers")
    )


def cluster_exemplars_and_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five questions nearest to and farthest from each 'tiers' cluster's centroid."""
    data = Dataset(spark, data_dir)
    return evaluation.exemplars_and_outliers(
        data.table("points"), data.centres("tiers"), size=5
    )


EXEMPLARS_AND_OUTLIERS_SQL = f"""
SELECT cluster_id, kind,
       row_number() OVER (
           PARTITION BY cluster_id, kind ORDER BY sign * distance, question_id)::INTEGER AS place,
       question_id, distance::DOUBLE AS distance
FROM (SELECT *, unnest(['exemplar', 'outlier']) AS kind, unnest([1, -1]) AS sign
      FROM {_TIER_ASSIGNMENTS})
QUALIFY place <= 5
"""


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise adjusted Rand index across 'tiers' and the five 'restart' sets."""
    data = Dataset(spark, data_dir)
    centroids = data.table("centroids").filter(
        "set_name RLIKE '^(tiers|restart_[1-5])$'"
    )
    weighted_points = collapse_duplicates(data.table("points"))
    return evaluation.compare_clusterings(
        weighted_points, collect_centre_sets(centroids)
    )


COMPARE_CLUSTERINGS_SQL = f"""
WITH sets AS (FROM {sql.centres("tiers")} UNION ALL FROM {sql.centres("restart_[1-5]")}),
labels AS MATERIALIZED {sql.nearest("points", "sets")},
partners AS (
    SELECT a.run AS set_a, b.run AS set_b, (a.cluster_id, b.cluster_id) AS cell,
           count(*) OVER (PARTITION BY a.run, b.run, a.cluster_id, b.cluster_id) - 1 AS in_both,
           count(*) OVER (PARTITION BY a.run, b.run, a.cluster_id) - 1 AS in_a,
           count(*) OVER (PARTITION BY a.run, b.run, b.cluster_id) - 1 AS in_b,
           count(*) OVER (PARTITION BY a.run, b.run) - 1 AS overall
    FROM labels a JOIN labels b ON a.question_id = b.question_id AND a.run < b.run)
SELECT set_a, set_b, n_cells,
       coalesce((found - expected) / nullif(most - expected, 0), 1) AS adjusted_rand
FROM (SELECT set_a, set_b, count(DISTINCT cell) AS n_cells, sum(in_both) AS found,
             sum(in_a) * sum(in_b) / nullif(sum(overall), 0) AS expected,
             (sum(in_a) + sum(in_b)) / 2 AS most
      FROM partners GROUP BY ALL)
"""


def cluster_stability_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster stability and centroid variation over 20 bootstrap fits from 'tiers'."""
    data = Dataset(spark, data_dir)
    weighted_points = kmeans.prepare_points(data.table("points"))
    return bootstrap_stability(weighted_points, data.centres("tiers"), resamples=20)
