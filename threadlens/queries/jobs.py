"""Variants of the end-to-end clustering job."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import LanguageAxis, Settings, StopRule
from threadlens.operators import kmeans
from threadlens.operators.points import build_points
from threadlens.operators.summary import report_lines
from threadlens.plans import point_table
from threadlens.plans.clustering import cluster_dump, cluster_postings, label_questions
from threadlens.plans.experiments import fit_each_setting
from threadlens.plans.ingest import ingest_dump
from threadlens.plans.releases import ModelRegistry
from threadlens.plans.resumable_fit import ResumableFit
from threadlens.queries import sql
from threadlens.queries.dumps import export_dump
from threadlens.runtime import cached, new_work_folder
from threadlens.sources.dataset import Dataset
from threadlens.sources.models import ClusterModel

RELEASE_ROUND_LIMITS = (1, 120, 2)


def cluster_dump_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the text dump, fitting 45 clusters by language and top answer score."""
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "clusters")
    return cluster_dump(spark, export_dump(data), output_dir, Settings(data.axis()))


def cluster_postings_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the typed postings table."""
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "clusters")
    return cluster_postings(data.table("postings"), output_dir, Settings(data.axis()))


def cluster_postings_low_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with a spread of 10, so seeding is uniform and clusters mix languages."""
    data = Dataset(spark, data_dir)
    settings = Settings(LanguageAxis(data.languages(), spread=10))
    return cluster_postings(
        data.table("postings"), new_work_folder(spark, "clusters"), settings
    )


def cluster_dump_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job from 'tiers' instead of sampled centroids; return non-empty clusters."""
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "clusters")
    summary = cluster_dump(
        spark,
        export_dump(data),
        output_dir,
        Settings(data.axis()),
        start=data.centres("tiers"),
    )
    return summary.filter("cluster_size > 0").drop("seed_question_id", "total_points")


CLUSTER_DUMP_FROM_CENTRES_SQL = f"""
WITH scored AS MATERIALIZED {sql.select_question_points(sql.PARSED_POSTINGS)},
model AS MATERIALIZED {sql.fit_from_stored_centres("scored", "tiers")}
SELECT cluster_id, cx, cy, cluster_size, lang, lang_percent_exact, lang_percent, median_score,
       position
FROM model JOIN {sql.summarise_clusters(sql.nearest("scored", "model"))} USING (cluster_id)
"""


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the postings table from the 'tiers' centroids and return the text report lines."""
    data = Dataset(spark, data_dir)
    path = new_work_folder(spark, "clusters")
    seeds = data.centres("tiers")
    summary = cluster_postings(
        data.table("postings"), path, Settings(data.axis()), start=seeds
    )
    return report_lines(summary)


FITTED_CLUSTER_REPORT_SQL = f"""
WITH scored AS MATERIALIZED {sql.select_question_points()},
model AS MATERIALIZED {sql.fit_from_stored_centres("scored", "tiers")}
SELECT * FROM {sql.report(sql.nearest("scored", "model"))}
"""


def release_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three fits on the dump from 'tiers' and return the model registry history.

    A model is released only if its run converges.
    """
    data = Dataset(spark, data_dir)
    axis = data.axis()
    seeds = data.centres("tiers")
    output_dir = new_work_folder(spark, "releases")
    postings = ingest_dump(spark, export_dump(data), f"{output_dir}/loaded").postings()
    points = point_table.build_point_table(postings, output_dir, axis)
    for max_iter in RELEASE_ROUND_LIMITS:
        settings = Settings(axis, stop=StopRule(max_iter=max_iter))
        ModelRegistry(spark, f"{output_dir}/runs").run(points, settings, seeds)
    return ModelRegistry(spark, f"{output_dir}/runs").history()


RELEASE_HISTORY_SQL = f"""
WITH scored AS MATERIALIZED {sql.select_question_points(sql.PARSED_POSTINGS)},
starts AS {sql.centres("tiers")},
path AS MATERIALIZED {sql.select_fit_iterations(sql.cross_join_runs("scored", "starts"), "starts")},
model AS MATERIALIZED (
    SELECT run_no::INTEGER AS run, max_iter, iteration AS rounds, shift, cluster_id, cx, cy
    FROM unnest({list(RELEASE_ROUND_LIMITS)}) WITH ORDINALITY AS limits(max_iter, run_no)
    JOIN path ON iteration = least(max_iter, (SELECT max(iteration) FROM path)))
SELECT run AS run_no, max_iter, count(distance) AS n_points, rounds,
       if(shift < 20, 'converged', 'round_limit') AS outcome, shift,
       coalesce(sum(distance), 0)::DOUBLE AS inertia,
       max(if(shift < 20, run, NULL)) OVER (ORDER BY run) AS released_run_no
FROM (SELECT DISTINCT run, max_iter, rounds, shift FROM model)
LEFT JOIN (SELECT run, distance FROM {sql.nearest("scored", "model")}) USING (run)
GROUP BY run, max_iter, rounds, shift
"""


def cluster_each_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for each valid row of ``run_settings``; record and skip invalid rows."""
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "runs")
    return fit_each_setting(
        data.table("postings"), data.table("run_settings"), data.languages(), output_dir
    )


def build_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one point per answered question with a known language and read back the table."""
    data = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "points")
    return point_table.build_point_table(
        data.table("postings"), output_dir, data.axis()
    )


QUESTION_POINTS_SQL = f"SELECT question_id, x, y FROM {sql.select_question_points()}"


def resume_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a fit from 'restart_2' after three iterations, then resume it from its checkpoint."""
    data = Dataset(spark, data_dir)
    checkpoint_dir = new_work_folder(spark, "fit")
    first_run = ResumableFit(spark, checkpoint_dir)
    first_run.begin(data.table("points"), data.centres("restart_2"))
    list(islice(first_run.steps(), 3))
    return ResumableFit(spark, checkpoint_dir).finish()


RESUME_KMEANS_FIT_SQL = f"""
SELECT cluster_id, cx, cy, rounds, greatest(rounds - 3, 0) AS rounds_after_restart
FROM {sql.fit_from_stored_centres("points", "restart_2")}
"""


def label_questions_with_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit from 'tiers', save the model, and reload it to write each question's cluster label."""
    data = Dataset(spark, data_dir)
    axis = data.axis()
    output_dir = new_work_folder(spark, "labels")
    with cached(build_points(data.table("postings"), axis)) as points:
        centroids = kmeans.fit(
            kmeans.prepare_points(points), data.centres("tiers")
        ).centres
        ClusterModel(centroids, axis).save(spark, f"{output_dir}/model")
        return label_questions(points, f"{output_dir}/model", f"{output_dir}/questions")


LABELLED_QUESTIONS_SQL = f"""
WITH scored AS MATERIALIZED {sql.select_question_points()},
model AS MATERIALIZED {sql.fit_from_stored_centres("scored", "tiers")}
SELECT question_id, lang, high_score, cluster_id FROM {sql.nearest("scored", "model")}
"""
