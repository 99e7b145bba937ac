"""Profiles of the clusters around given centres. Points outside the vocabulary are left out."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import summary
from threadlens.operators.points import collapse_duplicates
from threadlens.queries import sql
from threadlens.runtime import cut_lineage, new_work_folder
from threadlens.sources.dataset import Dataset
from threadlens.sources.text import write_report

_COARSE_ASSIGNMENTS_SQL = sql.nearest(
    sql.POINTS_WITH_LANGUAGE_SQL, sql.centres("coarse")
)
_TIERS_ASSIGNMENTS_SQL = sql.nearest(sql.POINTS_WITH_LANGUAGE_SQL, sql.centres("tiers"))


def _labelled(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    weighted_points = collapse_duplicates(dataset.table("points"))
    return summary.label_with_language(
        weighted_points, dataset.centres(set_name), dataset.axis()
    )


def cluster_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per language in each 'coarse' cluster and flag the dominant language."""
    return summary.language_counts(_labelled(spark, data_dir, "coarse"))


CLUSTER_LANGUAGE_COUNTS_SQL = f"""
SELECT cluster_id, lang, count(*) AS n_points,
       row_number() OVER (
           PARTITION BY cluster_id ORDER BY count(*) DESC, lang_index) = 1 AS dominant
FROM {_COARSE_ASSIGNMENTS_SQL} GROUP BY cluster_id, lang, lang_index
"""


def dominant_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent language in each 'coarse' cluster."""
    summary_df = summary.dominant_languages(_labelled(spark, data_dir, "coarse"))
    return summary_df.select("cluster_id", "lang")


DOMINANT_LANGUAGE_SQL = (
    f"SELECT cluster_id, lang FROM {sql.summarise_clusters(_COARSE_ASSIGNMENTS_SQL)}"
)


def dominant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant language's percentage share of each 'coarse' cluster."""
    summary_df = summary.dominant_languages(_labelled(spark, data_dir, "coarse"))
    return summary_df.select("cluster_id", "lang_percent_exact", "lang_percent")


DOMINANT_SHARE_SQL = f"""
SELECT cluster_id, lang_percent_exact, lang_percent FROM {sql.summarise_clusters(_COARSE_ASSIGNMENTS_SQL)}
"""


def cluster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each non-empty 'tiers' cluster."""
    return summary.cluster_sizes(_labelled(spark, data_dir, "tiers"))


CLUSTER_SIZE_SQL = f"SELECT cluster_id, cluster_size FROM {sql.summarise_clusters(_TIERS_ASSIGNMENTS_SQL)}"


def cluster_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median score of each non-empty 'tiers' cluster."""
    return summary.cluster_medians(_labelled(spark, data_dir, "tiers"))


CLUSTER_MEDIAN_SQL = f"SELECT cluster_id, median_score FROM {sql.summarise_clusters(_TIERS_ASSIGNMENTS_SQL)}"


def rank_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 'tiers' clusters in report order: by median score, then cluster id."""
    return summary.rank_clusters(cluster_median(spark, data_dir))


RANK_CLUSTERS_SQL = f"SELECT cluster_id, median_score, position FROM {sql.summarise_clusters(_TIERS_ASSIGNMENTS_SQL)}"


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 'coarse' cluster's size, dominant language and share, median score and rank."""
    return summary.summarise_clusters(_labelled(spark, data_dir, "coarse"))


CLUSTER_SUMMARY_SQL = f"SELECT * FROM {sql.summarise_clusters(_COARSE_ASSIGNMENTS_SQL)}"


def cluster_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fixed-width report for the 'tiers' clusters and return its numbered lines."""
    summary_df = summary.summarise_clusters(_labelled(spark, data_dir, "tiers"))
    lines = cut_lineage(summary.report_lines(summary_df))
    write_report(lines, new_work_folder(spark, "report"))
    return lines


CLUSTER_REPORT_TEXT_SQL = f"SELECT * FROM {sql.report(_TIERS_ASSIGNMENTS_SQL)}"
