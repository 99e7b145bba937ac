"""Profile clusters by size, dominant language and median score, and render the report.

The profiling operators take ``labelled_df``, the output of ``label_with_language``: distinct
coordinates with ``weight``, ``lang_index``, ``lang`` and ``cluster_id`` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadlens.config import LanguageAxis
from threadlens.operators.assignment import assign
from threadlens.operators.centres import AnyCentres
from threadlens.operators.points import decode_language
from threadlens.operators.ranking import weighted_medians
from threadlens.runtime import materialise_for_reuse, create_small_dataframe

# Report header lines and the format string for each cluster's row.
REPORT_HEADING = (
    "Resulting clusters:",
    "  Score  Dominant language (%percent)  Questions",
    "================================================",
)
REPORT_LINE = "%7d  %-17s (%-5.1f%%)      %7d"

# Sort key whose maximum is the dominant language: most points, ties broken by lowest index.
_DOMINANT_LANGUAGE_ORDER = "struct(n_points, -lang_index)"


def label_with_language(
    weighted_df: DataFrame,
    centres: AnyCentres,
    axis: LanguageAxis,
    strict: bool = False,
) -> DataFrame:
    """Label weighted points with their language and cluster, and materialise them for reuse.

    Points with an unknown language are dropped, or raise an error if ``strict`` is set.
    """
    valid_df = decode_language(weighted_df, axis, strict).filter("lang IS NOT NULL")
    return materialise_for_reuse(assign(valid_df, centres))


def _points_per_language(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy("cluster_id", "lang_index", "lang").agg(
        expr("sum(weight) AS n_points")
    )


def language_counts(labelled_df: DataFrame) -> DataFrame:
    """Count points per cluster and language, and flag each cluster's ``dominant`` language."""
    return _points_per_language(labelled_df).selectExpr(
        "cluster_id",
        "lang",
        "n_points",
        f"row_number() OVER (PARTITION BY cluster_id ORDER BY {_DOMINANT_LANGUAGE_ORDER} DESC) = 1 AS dominant",
    )


def dominant_languages(labelled_df: DataFrame) -> DataFrame:
    """Return each cluster's size, dominant language and that language's percentage of points.

    ``lang_percent_exact`` is the actual percentage. ``lang_percent``, shown in the text report,
    is 100 for a single-language cluster and 0 otherwise.
    """
    return (
        _points_per_language(labelled_df)
        .groupBy("cluster_id")
        .agg(
            expr("sum(n_points) AS cluster_size"),
            expr(f"max_by(lang, {_DOMINANT_LANGUAGE_ORDER}) AS lang"),
            expr("100D * max(n_points) / sum(n_points) AS lang_percent_exact"),
            expr("if(count(*) = 1, 100D, 0D) AS lang_percent"),
        )
    )


def cluster_sizes(labelled_df: DataFrame) -> DataFrame:
    """Count the points in each non-empty cluster."""
    return labelled_df.groupBy("cluster_id").agg(expr("sum(weight) AS cluster_size"))


def cluster_medians(labelled_df: DataFrame) -> DataFrame:
    """Compute the exact median score of each non-empty cluster."""
    return weighted_medians(labelled_df, ["cluster_id"], "y", "median_score")


def rank_clusters(profiles: DataFrame) -> DataFrame:
    """Add a 1-based ``position``, ranking clusters by ascending median score, then cluster id."""
    return profiles.selectExpr(
        "*", "row_number() OVER (ORDER BY median_score, cluster_id) AS position"
    )


def summarise_clusters(labelled_df: DataFrame) -> DataFrame:
    """Return the ranked profile of every non-empty cluster."""
    return rank_clusters(
        dominant_languages(labelled_df).join(cluster_medians(labelled_df), "cluster_id")
    )


def report_lines(summary_df: DataFrame) -> DataFrame:
    """Render the header and ranked clusters as fixed-width ``line`` rows with a ``line_no``."""
    header_df = create_small_dataframe(
        summary_df.sparkSession,
        enumerate(REPORT_HEADING, start=1),
        "line_no INT, line STRING",
    )
    body_df = summary_df.filter("position IS NOT NULL").selectExpr(
        f"position + {len(REPORT_HEADING)} AS line_no",
        f"format_string('{REPORT_LINE}', median_score, lang, lang_percent, cluster_size) AS line",
    )
    return header_df.union(body_df)
