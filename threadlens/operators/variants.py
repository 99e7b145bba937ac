"""Relatives of k-means that share its loop: per language, around medians, and by bisection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from threadlens.config import StopRule
from threadlens.functions.proximity import MANHATTAN
from threadlens.functions.scalars import truncated_mean
from threadlens.operators import kmeans
from threadlens.operators.assignment import assign, assign_runs
from threadlens.operators.centres import MAX_CENTRES, Centres, centres_table
from threadlens.operators.ranking import weighted_medians
from threadlens.runtime import (
    cached,
    collect_bounded,
    cut_lineage,
    create_small_dataframe,
)


def fit_per_language(
    scores: DataFrame,
    languages: Sequence[str],
    start: Sequence[int] = (1, 15, 121),
    stop: StopRule = StopRule(),
) -> DataFrame:
    """Fit one-dimensional tiers to each language's ``language_scores``, all in the same jobs."""
    weighted = kmeans.prepare_points(scores, ["lang_index", "high_score"])
    layout = {"axes": ["high_score"], "by": "lang_index"}
    tiers = {tier: (centre,) for tier, centre in enumerate(start)}
    fits = kmeans.fit_runs(
        weighted, dict.fromkeys(range(len(languages)), tiers), stop, **layout
    )
    all_sizes = kmeans.ClusterSums(weighted, **layout).sizes(kmeans.final_centres(fits))
    rows = [
        (languages[index], tier, centre, sizes[tier], fits[index].iteration)
        for index, sizes in all_sizes.items()
        if any(sizes.values())
        for tier, (centre,) in fits[index].centres.items()
    ]
    schema = "lang STRING, tier INT, centre BIGINT, n_questions BIGINT, rounds INT"
    return create_small_dataframe(scores.sparkSession, rows, schema)


def fit_kmedians(
    weighted: DataFrame, start: Centres, stop: StopRule = StopRule()
) -> DataFrame:
    """Cluster prepared points by Manhattan distance around exact medians; a row per centre."""

    def medians(runs: Mapping[int, Centres]) -> dict[int, Centres]:
        values = assign(weighted, runs[0], metric=MANHATTAN).selectExpr(
            "cluster_id", "weight", "stack(2, 'x', x, 'y', y) AS (axis, value)"
        )
        per_axis = weighted_medians(values, ["cluster_id", "axis"], "value", "median")
        found = {(key, axis): median for key, axis, median in per_axis.collect()}
        return {0: {key: (found[key, "x"], found[key, "y"]) for key, _ in found}}

    with cached(weighted):
        last = dict(kmeans.iterate(medians, {0: start}, stop))[0]
    labelled = assign(weighted, last.centres, metric=MANHATTAN)
    sizes = labelled.groupBy("cluster_id").agg(expr("sum(weight) AS n_points"))
    return (
        centres_table(weighted.sparkSession, last.centres)
        .join(sizes, "cluster_id", "left")
        .fillna(0)
        .selectExpr("*", f"{last.iteration} AS rounds")
    )


def bisect(
    weighted: DataFrame, depth: int = 6, stop: StopRule = StopRule()
) -> DataFrame:
    """Split prepared points in two, ``depth`` times over, and describe every node of the tree.

    Node ``n`` splits into ``2n`` and ``2n + 1``, which start at its least and greatest point.
    All nodes of a level are fitted in the same jobs.
    """
    members = weighted.selectExpr("1 AS node", "x", "y", "weight")
    nodes = []
    for level in range(depth + 1):
        described = collect_bounded(
            _describe_nodes(members), MAX_CENTRES, "nodes in a level"
        )
        nodes += [row.profile for row in described]
        starts = {
            row.node: {
                2 * row.node: tuple(row.least),
                2 * row.node + 1: tuple(row.greatest),
            }
            for row in described
            if row.least != row.greatest
        }
        if level == depth or not starts:
            break
        fits = kmeans.fit_runs(members, starts, stop, by="node")
        children = assign_runs(members, kmeans.final_centres(fits), by="node")
        members = cut_lineage(
            children.selectExpr("int(cluster_id) AS node", "x", "y", "weight")
        )
    schema = (
        "node INT, n_points BIGINT, cx BIGINT, cy BIGINT, min_y BIGINT, max_y BIGINT"
    )
    return create_small_dataframe(weighted.sparkSession, sorted(nodes), schema)


def _describe_nodes(members: DataFrame) -> DataFrame:
    profile = struct(
        "node",
        F.sum("weight"),
        truncated_mean("x"),
        truncated_mean("y"),
        F.min("y"),
        F.max("y"),
    )
    return members.groupBy("node").agg(
        profile.alias("profile"),
        expr("min(struct(x, y)) AS least"),
        expr("max(struct(x, y)) AS greatest"),
    )
