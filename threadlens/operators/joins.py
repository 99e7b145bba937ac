"""Skew-resistant joins for data dominated by a single key or a heavily duplicated row."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from threadlens.runtime import get_shuffle_partitions

# Lookup tables hold a few fixed-width columns, so this many rows stay near 100 MB.
MAX_BROADCAST_ROWS = 2_000_000

# Aggregating or sorting this many narrow rows takes a few hundred MB at most.
TASK_ROWS = 500_000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 3
_MIN_HOT_WEIGHT = _MIN_SAMPLE_HITS / _SAMPLE_FRACTION

# Salt buckets are this many times smaller than a partition, so that hash collisions even out.
_SALTS_PER_PARTITION = 16

# Salt count per hot key, in descending weight order. Keys of any type are stored as 64-bit hashes.
HotKeys = dict[int, int]


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that would each fill at least half of an average shuffle partition.

    There are at most twice as many hot keys as partitions. They are estimated from a small sample
    of the key columns, which only affects how work is distributed, never the join result.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_counts = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{_hash_expr(keys)} AS key")
        .rollup("key")
        .agg(F.expr("count(*) AS hits"))
        .orderBy(desc("hits"))
        .take(2 * num_partitions + 1)
    )
    hits_per_partition = (
        max((row.hits for row in key_counts), default=0) / num_partitions
    )
    return {
        row.key: math.ceil(row.hits / hits_per_partition * _SALTS_PER_PARTITION)
        for row in key_counts
        if row.key is not None
        and row.hits >= max(hits_per_partition / 2, _MIN_SAMPLE_HITS)
    }


def find_hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], weight: str
) -> HotKeys:
    """Like ``find_hot_keys``, but for a table with one row per key and its exact ``weight``."""
    return find_hot_join_keys(counts_df, keys, weight, "0")[0]


def find_hot_join_keys(
    counts_df: DataFrame,
    keys: Sequence[str],
    left_count_expr: str,
    right_count_expr: str,
) -> tuple[HotKeys, HotKeys]:
    """Find the hot keys on both sides of an inner join from exact per-key row counts.

    A key's weight is its input plus output rows, so it can be hot even if neither side is skewed.
    The larger side is salted first, and the smaller side only if that is not enough.
    """
    num_partitions = get_shuffle_partitions(counts_df.sparkSession)
    weight = f"double({left_count_expr}) * {right_count_expr} + {left_count_expr} + {right_count_expr}"
    top_keys = (
        counts_df.selectExpr(
            "*",
            f"if({weight} >= {_MIN_HOT_WEIGHT}, {_hash_expr(keys)}, NULL) AS hashed",
        )
        .rollup("hashed")
        .agg(
            *(
                F.expr(f"sum({expr})")
                for expr in (weight, left_count_expr, right_count_expr)
            )
        )
        .toDF("key", "weight", "left_rows", "right_rows")
        .orderBy(desc("weight"))
        .take(2 * num_partitions + 2)
    )
    weight_per_partition = (
        max((row.weight for row in top_keys), default=0) / num_partitions
    )
    left_hot_keys, right_hot_keys = {}, {}
    for key, weight, n_left, n_right in top_keys:
        if key is not None and weight >= weight_per_partition / 2:
            num_salts = math.ceil(weight / weight_per_partition * _SALTS_PER_PARTITION)
            larger, smaller = (
                (left_hot_keys, right_hot_keys)
                if n_left >= n_right
                else (right_hot_keys, left_hot_keys)
            )
            larger[key] = min(num_salts, max(n_left, n_right))
            if larger[key] < num_salts and min(n_left, n_right) > 1:
                smaller[key] = math.ceil(num_salts / larger[key])
    return left_hot_keys, right_hot_keys


def hot_key_condition(keys: Sequence[str], hot_keys: HotKeys) -> str:
    """Build a SQL predicate that matches rows with any of the given hot keys."""
    return (
        f"{_hash_expr(keys)} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )


def estimate_num_tasks(*tables: DataFrame, size: int | None = None) -> int:
    """Estimate a task count for materialised tables that bounds rows per task and uses all cores.

    The tables are counted unless ``size`` provides their combined row count.
    """
    spark = tables[0].sparkSession
    min_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    if size is None:
        size = sum(table.count() for table in tables)
    return max(min_tasks, math.ceil(size / TASK_ROWS))


def repartition_and_group(
    rows: DataFrame,
    keys: Sequence[str],
    tasks: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate materialised rows by nearly unique ``keys`` in bounded memory.

    Map-side aggregation saves nothing on such keys and buffers a whole input split, so the rows
    are first repartitioned into ``tasks`` partitions. Only hot keys are pre-aggregated.
    """
    hot_keys = find_hot_keys(rows, keys)
    is_hot = F.expr(hot_key_condition(keys, hot_keys))
    grouped_df = aggregate(rows.filter(~is_hot).repartition(tasks, *keys))
    return (
        grouped_df.unionByName(aggregate(rows.filter(is_hot)))
        if hot_keys
        else grouped_df
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys to spread their rows across tasks.

    The other side's matching rows are replicated for each salt. Neither side is ever broadcast:
    duplicate rows compress so well that a huge table can look small to the planner.
    If ``tasks`` is set, the join uses at least that many partitions regardless of compression.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"{', '.join(keys)} must have the same type on both sides to hash alike"
        )
    if right_hot_keys and how != "inner":
        raise ValueError("only an inner join can spread hot keys of its right side")
    salt_cols = []
    if left_hot_keys:
        left, right = _add_salt(left, right, keys, left_hot_keys, "left_salt")
        salt_cols.append("left_salt")
    if right_hot_keys:
        right, left = _add_salt(right, left, keys, right_hot_keys, "right_salt")
        salt_cols.append("right_salt")
    if tasks:
        tasks = max(tasks, get_shuffle_partitions(left.sparkSession))
        left, right = (
            side.repartition(tasks, *keys, *salt_cols) for side in (left, right)
        )
    return left.join(right.hint("merge"), [*keys, *salt_cols], how).drop(*salt_cols)


def _add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign salts round-robin on the skewed side and replicate the other side for each salt.

    Round-robin assignment spreads even exact duplicates. Each task first sorts its hot rows by
    content hash, so the salts stay deterministic if a retry receives the rows in another order.
    """
    map_entries = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in hot_keys.items()
    )
    num_salts_expr = f"if({hot_key_condition(keys, hot_keys)}, map({map_entries})[{_hash_expr(keys)}], 1)"
    row_hash = F.expr(
        f"if({hot_key_condition(keys, hot_keys)}, {_hash_expr(skewed_df.columns)}, 0)"
    )
    salt_expr = f"int(monotonically_increasing_id() % {num_salts_expr})"
    return (
        skewed_df.sortWithinPartitions(row_hash).selectExpr(
            "*", f"{salt_expr} AS {name}"
        ),
        other_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS {name}"
        ),
    )


def skew_join(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join materialised ``rows`` to a DataFrame of any size, salting the hot keys of ``rows``."""
    return salted_join(
        rows, other_df, keys, how, find_hot_keys(rows, keys), tasks=tasks
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Count a narrow DataFrame and return whether it is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table, broadcasting it if small and salting otherwise.

    ``lookup_df`` should be stored, cached or checkpointed, so that counting it is cheap.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return skew_join(rows, lookup_df, keys, how, tasks)
