"""Queries that fit k-means and related clustering algorithms."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import coresets, density, kmeans, tuning, variants
from threadlens.operators.centres import collect_centre_sets
from threadlens.operators.points import build_points, language_scores
from threadlens.operators.tiers import optimal_tiers
from threadlens.plans.experiments import (
    fit_from_uniform_sample,
    fit_on_coreset,
    keep_best_start,
)
from threadlens.queries import sql
from threadlens.runtime import new_work_folder
from threadlens.sources.dataset import Dataset

SWEPT_SPREADS = (1, 10, 100, 500, 50_000)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit integer k-means initialised from 'tiers' and return the final centroids."""
    data = Dataset(spark, data_dir)
    final_step = kmeans.fit(
        kmeans.prepare_points(data.table("points")), data.centres("tiers")
    )
    return kmeans.fit_table(spark, final_step)


KMEANS_FIT_SQL = f"""
SELECT cluster_id, cx, cy, rounds, shift, shift < 20 AS converged
FROM {sql.fit_from_stored_centres("points", "tiers")}
"""


def kmeans_fit_any_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means from a uniform sample, with an uncapped k of ``ceil(n_points / 10)``."""
    points = Dataset(spark, data_dir).table("points")
    return fit_from_uniform_sample(
        points, (points.count() + 9) // 10, new_work_folder(spark, "fit")
    )


def kmeans_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids at each iteration of a fit initialised from 'restart_1'."""
    data = Dataset(spark, data_dir)
    steps = kmeans.fit_steps(
        kmeans.prepare_points(data.table("points")), data.centres("restart_1")
    )
    return kmeans.trace_table(spark, steps)


KMEANS_TRACE_SQL = f"""
WITH starts AS {sql.centres("restart_1")}
SELECT * EXCLUDE (run), shift < 20 AS converged, iteration = 120 AND shift >= 20 AS hit_cap
FROM {sql.select_fit_iterations(sql.cross_join_runs("points", "starts"), "starts")}
"""


def kmeans_best_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit from the five 'restart' sets, then flag and save the fit with the lowest inertia."""
    data = Dataset(spark, data_dir)
    seeds = collect_centre_sets(
        data.table("centroids").filter("set_name RLIKE '^restart_[1-5]$'")
    )
    return keep_best_start(
        data.table("points"), seeds, new_work_folder(spark, "restarts")
    )


KMEANS_BEST_RESTART_SQL = f"""
WITH model AS MATERIALIZED {sql.fit_from_stored_centres("points", "restart_[1-5]")}
SELECT run AS set_name, rounds, count(DISTINCT cluster_id)::INTEGER AS n_clusters,
       coalesce(sum(distance), 0)::DOUBLE AS inertia,
       row_number() OVER (ORDER BY sum(distance), run) = 1 AS best
FROM (SELECT DISTINCT run, rounds FROM model)
LEFT JOIN {sql.nearest("points", "model")} USING (run, rounds) GROUP BY run, rounds
"""


def kmeans_elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit from each 'size_' centroid set and compare inertia as k increases (elbow method)."""
    data = Dataset(spark, data_dir)
    seeds = collect_centre_sets(
        data.table("centroids").filter("startswith(set_name, 'size_')")
    )
    weighted_points = kmeans.prepare_points(
        build_points(data.table("postings"), data.axis())
    )
    return tuning.elbow_sweep(weighted_points, seeds)


KMEANS_ELBOW_SWEEP_SQL = f"""
WITH scored AS MATERIALIZED {sql.select_question_points()},
model AS MATERIALIZED {sql.fit_from_stored_centres("scored", "size_*")}
SELECT *, inertia / nullif(lag(inertia) OVER (ORDER BY k, set_name), 0) AS inertia_ratio
FROM (SELECT run AS set_name, k, rounds, coalesce(sum(distance), 0)::DOUBLE AS inertia
      FROM (SELECT run, rounds, count(*)::INTEGER AS k FROM model GROUP BY ALL)
      LEFT JOIN {sql.nearest("scored", "model")} USING (run, rounds) GROUP BY ALL)
"""


def spread_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the spacing between languages and measure the language purity of each fit."""
    data = Dataset(spark, data_dir)
    axis = data.axis()
    scores = language_scores(data.table("postings"), axis.languages)
    return tuning.spread_sweep(
        scores, SWEPT_SPREADS, data.centres("tiers"), axis.spread
    )


SPREAD_SWEEP_SQL = f"""
WITH spreads AS (SELECT unnest({list(SWEPT_SPREADS)}) AS run),
tiers AS (SELECT * FROM centroids WHERE set_name = 'tiers'),
starts AS (SELECT run, cluster_id, cx * run // 50000 AS cx, cy
           FROM {sql.cross_join_runs("tiers", "spreads")}),
scaled AS MATERIALIZED (SELECT run, question_id, lang, lang_index * run AS x, y
                        FROM {sql.cross_join_runs(sql.select_question_points(), "spreads")}),
model AS MATERIALIZED {sql.select_fitted_centres("scaled", "starts")},
clusters AS (
    SELECT run, cluster_id, count(*) AS n_languages, max(n) AS dominant, sum(n) AS size
    FROM (SELECT run, cluster_id, lang, count(*) AS n
          FROM {sql.assign_nearest_per_run("scaled", "model")} GROUP BY ALL)
    GROUP BY ALL)
SELECT run AS spread, rounds, count(cluster_id)::INTEGER AS n_clusters,
       (count(*) FILTER (n_languages > 1))::INTEGER AS n_mixed,
       100 * sum(dominant) / sum(size) AS purity_percent
FROM (SELECT DISTINCT run, rounds FROM model) LEFT JOIN clusters USING (run) GROUP BY ALL
"""


def kmeans_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit low, middle and high score centroids separately for each language."""
    data = Dataset(spark, data_dir)
    languages = data.languages()
    scores = language_scores(data.table("postings"), languages)
    return variants.fit_per_language(scores, languages, start=(1, 15, 121))


KMEANS_PER_LANGUAGE_SQL = f"""
WITH scored AS MATERIALIZED (
    SELECT lang AS run, question_id, 0 AS x, y FROM {sql.select_question_points()}),
starts AS (
    SELECT run, unnest([0, 1, 2]) AS cluster_id, 0::BIGINT AS cx, unnest([1, 15, 121])::BIGINT AS cy
    FROM (SELECT DISTINCT run FROM scored)),
model AS MATERIALIZED {sql.select_fitted_centres("scored", "starts")}
SELECT run AS lang, cluster_id AS tier, cy AS centre, count(question_id) AS n_questions, rounds
FROM model LEFT JOIN {sql.assign_nearest_per_run("scored", "model")} USING (run, cluster_id, cy, rounds)
GROUP BY ALL
"""


def kmedians_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-medians from 'tiers' to get centroids that are robust to outlier scores."""
    data = Dataset(spark, data_dir)
    return variants.fit_kmedians(
        kmeans.prepare_points(data.table("points")), data.centres("tiers")
    )


KMEDIANS_FIT_SQL = f"""
WITH starts AS {sql.centres("tiers")}, copies AS {sql.cross_join_runs("points", "starts")},
model AS MATERIALIZED {sql.select_fitted_centres("copies", "starts", medians=True)}
SELECT cluster_id, cx, cy, count(question_id) AS n_points, rounds
FROM model LEFT JOIN {sql.assign_nearest_per_run("copies", "model", sql.MANHATTAN_DISTANCE_SQL)}
USING (cluster_id, cx, cy, rounds) GROUP BY ALL
"""


def bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bisecting k-means tree of depth six, from language groups down to score levels."""
    return variants.bisect(
        kmeans.prepare_points(Dataset(spark, data_dir).table("points")), depth=6
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster by density (at least ten neighbours within radius 3); isolated points are noise."""
    points = Dataset(spark, data_dir).table("points")
    return density.density_clusters(points, radius=3, min_neighbours=10)


def optimal_score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the globally optimal split of each language's scores into three tiers."""
    data = Dataset(spark, data_dir)
    languages = data.languages()
    return optimal_tiers(language_scores(data.table("postings"), languages), languages)


def distance_weighted_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 45 initial centroids, weighted by distance to cover rare languages and outliers."""
    return coresets.distance_weighted_seeds(
        Dataset(spark, data_dir).table("points"), k=45
    )


def kmeans_fit_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit from 'tiers' on a coreset of at most 2,000 weighted points and evaluate on all points."""
    data = Dataset(spark, data_dir)
    points = build_points(data.table("postings"), data.axis())
    output_dir = new_work_folder(spark, "coreset")
    return fit_on_coreset(points, data.centres("tiers"), output_dir, size=2000)
