"""The stages of a k-means update as separate DataFrame operators, for inspecting one iteration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from threadlens.config import StopRule
from threadlens.functions.scalars import squared_distance, truncated_mean
from threadlens.operators.assignment import assign
from threadlens.operators.centres import Centres, centres_table
from threadlens.operators.gates import require_no_rows
from threadlens.operators.points import collapse_duplicates
from threadlens.runtime import cut_lineage


def cluster_means(labelled_df: DataFrame) -> DataFrame:
    """Compute each cluster's size and truncated mean (``cx``, ``cy``) from its weighted points."""
    return labelled_df.groupBy("cluster_id").agg(
        expr("sum(weight) AS n_points"),
        truncated_mean("x").alias("cx"),
        truncated_mean("y").alias("cy"),
    )


def _alias_as_old_centres(centres_df: DataFrame) -> DataFrame:
    return centres_df.selectExpr("cluster_id", "cx AS old_cx", "cy AS old_cy")


def carry_forward(centres_df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Update centres to the new means, keeping the previous coordinates for empty clusters."""
    return (
        _alias_as_old_centres(centres_df)
        .join(means_df, "cluster_id", "left")
        .selectExpr(
            "cluster_id",
            "old_cx",
            "old_cy",
            "coalesce(n_points, 0) AS n_points",
            "coalesce(cx, old_cx) AS cx",
            "coalesce(cy, old_cy) AS cy",
        )
    )


def with_squared_move(df: DataFrame) -> DataFrame:
    """Add ``move``, the squared distance between a centre's old and new coordinates."""
    return df.withColumn("move", squared_distance("old_cx", "old_cy", "cx", "cy"))


def centroid_shift(
    old_df: DataFrame, new_df: DataFrame, stop_rule: StopRule = StopRule()
) -> DataFrame:
    """Return one row with the total squared shift between two centre sets and a convergence flag.

    Raises an error unless both DataFrames contain the same cluster ids.
    """
    joined_df = cut_lineage(
        with_squared_move(
            _alias_as_old_centres(old_df).join(new_df, "cluster_id", "full")
        )
    )
    require_no_rows(
        joined_df.filter("move IS NULL").select("cluster_id"), "centre in only one set"
    )
    totals_df = joined_df.selectExpr(
        "count(*) AS n_centres", "coalesce(sum(move), 0D) AS shift"
    )
    return totals_df.withColumn("converged", col("shift") < stop_rule.eta)


def kmeans_step(
    points: DataFrame, centres: Centres, stop_rule: StopRule = StopRule()
) -> DataFrame:
    """Run one k-means iteration and return a row per centre with its old and new coordinates."""
    means_df = cluster_means(assign(collapse_duplicates(points), centres))
    return (
        with_squared_move(
            carry_forward(centres_table(points.sparkSession, centres), means_df)
        )
        .selectExpr("*", "sum(move) OVER () AS shift")
        .withColumn("converged", col("shift") < stop_rule.eta)
    )
