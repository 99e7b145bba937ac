"""Ranks, running totals and medians that avoid processing a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadlens.runtime import cut_lineage

_BLOCK_BITS = 16


def _over_clause(keys: Sequence[str], order_by: Sequence[str] = ()) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = (
        f"ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING" if order_by else ""
    )
    return f"OVER ({partition_clause} {order_clause})"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in a new ``place`` column.

    ``order_by`` lists ascending SQL expressions that must uniquely order the rows of a group.
    For small ``n``, Spark applies a window group limit before the shuffle. For larger ``n``,
    rows are ranked across range partitions.
    """
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= limit_threshold:
        ranked_df = df.selectExpr(
            "*", f"row_number() {_over_clause(keys, order_by)} AS place"
        )
    else:
        ranked_df = running_total(df, keys, order_by, "1").selectExpr(
            *df.columns, "through AS place"
        )
    rank_type = "int" if n < 2**31 else "bigint"
    return ranked_df.filter(f"place <= {n}").withColumn(
        "place", col("place").cast(rank_type)
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_expr: str
) -> DataFrame:
    """Add the per-group cumulative sum (``through``) and ``total`` of ``sum_expr``.

    Rows are split into evenly sized range partitions. Each partition is summed independently,
    then offset by the sums of the group's preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*map(F.expr, [*keys, *order_by]))
    blocks_df = cut_lineage(
        partitioned_df.selectExpr("*", "spark_partition_id() AS block")
    )
    return _sum_by_block(blocks_df, keys, order_by, {"": sum_expr})


def with_cumulative_sums(
    histogram: DataFrame, keys: Sequence[str], value_col: str, **sum_exprs: str
) -> DataFrame:
    """Add the per-group cumulative sum (``through``) and ``total`` of ``weight``.

    ``histogram`` must have one row per group and value. Each keyword argument adds
    ``<name>_through`` and ``<name>_total`` for another SQL expression. Values are bucketed by
    their high bits, so with 32-bit values no window partition exceeds 65,536 rows.
    """
    blocks_df = histogram.selectExpr(
        "*", f"shiftright({value_col}, {_BLOCK_BITS}) AS block"
    )
    exprs_by_prefix = {f"{name}_": expr for name, expr in sum_exprs.items()}
    return _sum_by_block(
        blocks_df, keys, [value_col], {"": "weight", **exprs_by_prefix}
    )


def _sum_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: dict[str, str],
) -> DataFrame:
    block_keys = [*keys, "block"]
    offsets_df = (
        df.groupBy(*block_keys)
        .agg(
            *(
                F.expr(f"sum({expr}) AS {prefix}own")
                for prefix, expr in sum_exprs.items()
            )
        )
        .selectExpr(
            *block_keys,
            *(
                f"sum({prefix}own) {_over_clause(keys)} AS {prefix}total"
                for prefix in sum_exprs
            ),
            *(
                f"sum({prefix}own) {_over_clause(keys, ['block'])} - {prefix}own AS {prefix}earlier"
                for prefix in sum_exprs
            ),
        )
    )
    return df.join(offsets_df, block_keys).selectExpr(
        *(column for column in df.columns if column != "block"),
        *(
            f"{prefix}earlier + sum({expr}) {_over_clause(block_keys, order_by)} AS {prefix}through"
            for prefix, expr in sum_exprs.items()
        ),
        *(f"{prefix}total" for prefix in sum_exprs),
    )


def median_from_cumulative_sums(value_col: str) -> Column:
    """Build an exact median aggregate over the output of ``with_cumulative_sums``.

    For an even count, the median is the truncated mean of the two middle values.
    """
    lower = f"min({value_col}) FILTER (WHERE 2 * through >= total)"
    upper = f"min({value_col}) FILTER (WHERE 2 * through > total)"
    return F.expr(f"(bigint({lower}) + {upper}) div 2")


def weighted_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group, weighted by the ``weight`` column."""
    histogram = df.groupBy(*keys, value_col).agg(F.expr("sum(weight) AS weight"))
    grouped = with_cumulative_sums(histogram, keys, value_col).groupBy(*keys)
    return grouped.agg(median_from_cumulative_sums(value_col).alias(output_col))
