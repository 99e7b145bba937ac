"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame

from threadlens.runtime import materialise_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node id it can reach.

    ``edges`` has two columns of node ids, in either order and possibly with duplicates. Each
    iteration hooks a node's smaller neighbours onto the smallest one and applies pointer jumping,
    until every component is a star. Long paths halve in each iteration. A star's root is never a
    grouping key, and the only join on it is a plain join that Spark can split when skewed.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node",
        f"least({src}, {dst}) AS link",
        "true AS moved",
    )
    graph = _with_min_link(oriented_edges)
    while graph.filter("moved OR link != lowest").count():
        hooked_edges = graph.selectExpr(
            "if(link = lowest, node, link) AS node",
            "lowest AS link",
            "link != lowest AS moved",
        )
        parents = graph.filter("link = lowest").selectExpr(
            "node AS link", "lowest AS parent"
        )
        graph = _with_min_link(
            hooked_edges.join(parents, "link", "left").selectExpr(
                "node",
                "coalesce(parent, link) AS link",
                "moved OR parent IS NOT NULL AS moved",
            )
        )
    return graph.selectExpr("node", "link AS component")


def _with_min_link(oriented_edges: DataFrame) -> DataFrame:
    distinct_edges = (
        oriented_edges.groupBy("node", "link")
        .agg({"moved": "max"})
        .toDF(*oriented_edges.columns)
    )
    # Parquet gives accurate size statistics. A checkpoint's estimate would be squared each iteration.
    return materialise_to_parquet(
        distinct_edges.selectExpr("*", "min(link) OVER (PARTITION BY node) AS lowest")
    )
