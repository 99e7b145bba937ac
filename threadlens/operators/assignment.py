"""Assign points to their nearest centre, breaking ties by the lowest cluster id.

Multiple numbered sets of centres, called runs, can be evaluated in one pass. If ``by`` names a
column, each row is compared only with the run given in that column; otherwise with every run.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from threadlens.errors import SettingsError, SizeLimitError
from threadlens.functions import proximity
from threadlens.functions.scalars import exact_squared_distance
from threadlens.operators.centres import (
    AnyCentres,
    Centres,
    fits_in_memory,
    collect_or_store_centres,
)
from threadlens.operators.joins import lookup_join
from threadlens.operators.points import AXES
from threadlens.runtime import materialise_to_parquet

# Maximum number of centres for a generated SQL expression; larger sets use a pruned search.
MAX_EXPRESSION_CENTRES = 64

# Maximum number of centres, and of distinct points, per task in a tiled search.
TILE_ROWS = 100_000

_RUN = StructField("run", IntegerType())
_CLUSTER_ID = StructField("cluster_id", LongType())
_DISTANCE = StructField("distance", DoubleType())
_SUMS = StructField("sums", ArrayType(DecimalType(38, 0)))


def _build_search(
    runs: Mapping[int, Centres], axes: Sequence[str], by: str | None, metric: int
) -> proximity.SearchSpec:
    if not all(runs.values()):
        raise SettingsError("the set of centres is empty")
    if not fits_in_memory(sum(map(len, runs.values()))):
        raise SizeLimitError("too many centres for memory; pass them as a table")
    centre_sets = []
    for run, centres in runs.items():
        cluster_ids, centre_coords = zip(*sorted(centres.items()))
        coords_by_axis = np.array(list(zip(*centre_coords)), dtype=np.int64)
        centre_sets.append(
            proximity.CentreSet(
                run, np.array(cluster_ids, dtype=np.int64), coords_by_axis
            )
        )
    return proximity.SearchSpec(centre_sets, axes, by, metric)


def _label_points(
    points: DataFrame, spec: proximity.SearchSpec, new_fields: list[StructField]
) -> DataFrame:
    label_fn = partial(
        proximity.label_batches, spec, [field.name for field in new_fields]
    )
    return points.mapInArrow(label_fn, StructType([*points.schema, *new_fields]))


def assign(
    points: DataFrame,
    centres: AnyCentres,
    axes: Sequence[str] = AXES,
    metric: int = proximity.SQUARED_EUCLIDEAN,
) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and the ``distance`` to it.

    In-memory centres avoid a shuffle, and small sets also avoid Python workers. A DataFrame of
    centres uses the default axes, with a tiled search if it exceeds the in-memory limit even
    after deduplicating its coordinates.
    """
    if isinstance(centres, DataFrame):
        distinct_centres = centres.groupBy("cx", "cy").agg(
            expr("min(cluster_id) AS cluster_id")
        )
        centres = collect_or_store_centres(distinct_centres)
    if isinstance(centres, DataFrame):
        return _assign_by_tiles(points, centres)
    if (
        metric == proximity.SQUARED_EUCLIDEAN
        and 0 < len(centres) <= MAX_EXPRESSION_CENTRES
    ):
        if _max_safe_coordinate(centres) >= 2**31:
            return _assign_by_expression(points, centres, axes)
    return _label_points(
        points,
        _build_search({0: centres}, axes, None, metric),
        [_CLUSTER_ID, _DISTANCE],
    )


def assign_runs(
    points: DataFrame,
    runs: Mapping[int, Centres],
    axes: Sequence[str] = AXES,
    by: str | None = None,
) -> DataFrame:
    """Apply ``assign`` for multiple runs in one pass.

    Without ``by``, return one row per point and run, identified by a new ``run`` column. With
    ``by``, return one row for each point whose run is in ``runs``.
    """
    new_fields = [_CLUSTER_ID, _DISTANCE] if by else [_RUN, _CLUSTER_ID, _DISTANCE]
    return _label_points(
        points, _build_search(runs, axes, by, proximity.SQUARED_EUCLIDEAN), new_fields
    )


def partial_sums(
    weighted_points: DataFrame,
    runs: Mapping[int, Centres],
    axes: Sequence[str],
    by: str | None,
) -> DataFrame:
    """Assign points and return ``sums`` of weight and each axis per task, run and cluster."""
    aggregate_fn = partial(
        proximity.tally_batches,
        _build_search(runs, axes, by, proximity.SQUARED_EUCLIDEAN),
    )
    return weighted_points.mapInArrow(
        aggregate_fn, StructType([_RUN, _CLUSTER_ID, _SUMS])
    )


def partial_sums_in_memory(
    weighted_points: pa.Table, centres: Centres
) -> dict[int, list[int]]:
    """Compute ``partial_sums`` for each non-empty cluster from a small in-memory Arrow table."""
    spec = _build_search({0: centres}, AXES, None, proximity.SQUARED_EUCLIDEAN)
    (sums_batch,) = proximity.tally_batches(spec, weighted_points.to_batches())
    return {
        row["cluster_id"]: list(map(int, row["sums"])) for row in sums_batch.to_pylist()
    }


def assign_to_table(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Apply ``assign`` with a DataFrame of centres, collecting it first if it fits in memory."""
    return assign(points, collect_or_store_centres(centres))


def _max_safe_coordinate(centres: Centres) -> int:
    """Return the largest coordinate for which ``_assign_by_expression`` scores fit in 64 bits."""
    headroom = 2**62 // len(centres) - max(
        sum(c * c for c in coords) for coords in centres.values()
    )
    return headroom // max(2 * sum(map(abs, coords)) + 1 for coords in centres.values())


def _assign_by_expression(
    points: DataFrame, centres: Centres, axes: Sequence[str]
) -> DataFrame:
    """Assign points in SQL using the score ``c * c - 2 * c * point`` to rank centres by distance.

    The score is an integer and linear in the point. It is scaled to encode the centre's index in
    the remainder, so a single ``least`` finds the nearest centre and breaks ties.
    """
    cluster_ids, centre_coords = zip(*sorted(centres.items()))
    num_centres = len(cluster_ids)
    score_exprs = [
        " + ".join(f"{-2 * num_centres * c}L * {axis}" for c, axis in zip(coords, axes))
        + f" + {num_centres * sum(c * c for c in coords) + index}L"
        for index, coords in enumerate(centre_coords)
    ]

    def build_array_lookup(values: Sequence[int], index_expr: str) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[{index_expr}]"

    def build_deltas(index_expr: str) -> list[str]:
        return [
            f"{axis} - {build_array_lookup(values, index_expr)}"
            for axis, values in zip(axes, zip(*centre_coords))
        ]

    # Fall back to decimals for coordinates that could overflow. This branch also excludes the
    # projection from whole-stage codegen, whose single method would be too long for the JVM to compile.
    decimal_deltas = (f"cast({delta} AS DECIMAL(18, 0))" for delta in build_deltas("i"))
    exact_distance = " + ".join(f"{delta} * {delta}" for delta in decimal_deltas)
    in_safe_range = " AND ".join(
        f"abs(bigint({axis})) <= {_max_safe_coordinate(centres)}" for axis in axes
    )
    nearest_index = f"""
        if({in_safe_range}, int(pmod(least({", ".join(score_exprs)}, NULL), {num_centres})),
           array_min(transform(sequence(0, {num_centres - 1}), i -> struct({exact_distance}, i AS i))).i)"""
    return points.selectExpr("*", f"{nearest_index} AS nearest").selectExpr(
        "* EXCEPT (nearest)",
        f"{build_array_lookup(cluster_ids, 'nearest')} AS cluster_id",
        " + ".join(f"pow({delta}, 2)" for delta in build_deltas("nearest"))
        + " AS distance",
    )


def _assign_by_tiles(points: DataFrame, distinct_centres: DataFrame) -> DataFrame:
    """Assign points to materialised, distinct centres, loading at most one tile at a time.

    Centres are range-partitioned by coordinates into evenly sized tiles. A sample of the centres
    gives an upper bound on each point's nearest-centre distance, and the point is routed to every
    tile within that bound. Tiles that receive many points are replicated across tasks.
    """
    num_tiles = math.ceil(distinct_centres.count() / TILE_ROWS)
    tiled_centres = materialise_to_parquet(
        distinct_centres.repartitionByRange(num_tiles, "cx", "cy").selectExpr(
            "*", "spark_partition_id() AS tile"
        )
    )
    bound_exprs = (agg_fn(f"c{axis}") for agg_fn in (F.min, F.max) for axis in AXES)
    bounding_boxes = np.array(
        tiled_centres.groupBy("tile").agg(*bound_exprs).collect()
    ).T
    sample = (
        distinct_centres.select("cx", "cy")
        .orderBy(xxhash64("cx", "cy"))
        .limit(TILE_ROWS)
        .toArrow()
    )
    routed_points = materialise_to_parquet(
        points.select(*AXES)
        .distinct()
        .sortWithinPartitions(*AXES)
        .mapInArrow(
            partial(proximity.route_batches, np.array(sample.columns), bounding_boxes),
            "x BIGINT, y BIGINT, tile INT",
        )
    )
    replica_counts = routed_points.groupBy("tile").agg(
        expr(f"ceil(count(*) / {TILE_ROWS}) AS copies")
    )
    salted_points = lookup_join(routed_points, replica_counts, ["tile"]).selectExpr(
        "x", "y", "array(tile, pmod(xxhash64(x, y), copies)) AS task"
    )
    replicated_centres = (
        lookup_join(tiled_centres, replica_counts, ["tile"])
        .selectExpr("*", "explode(sequence(0, copies - 1)) AS copy")
        .selectExpr("cluster_id", "cx", "cy", "array(tile, copy) AS task")
    )
    nearest_expr = f"min(struct({exact_squared_distance('x', 'y', 'cx', 'cy')} AS distance, cluster_id))"
    labels = materialise_to_parquet(
        salted_points.groupBy("task")
        .cogroup(replicated_centres.groupBy("task"))
        .applyInArrow(
            proximity.search_tile, "x LONG, y LONG, cluster_id LONG, cx LONG, cy LONG"
        )
        .groupBy(*AXES)
        .agg(expr(f"{nearest_expr} AS best"))
        .selectExpr(*AXES, "best.cluster_id", "double(best.distance) AS distance")
    )
    return lookup_join(points, labels, AXES).select(
        *points.columns, "cluster_id", "distance"
    )
