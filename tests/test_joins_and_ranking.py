"""Tests for join and ranking helpers that distribute skewed keys and large groups across tasks."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import asc, desc

from tests.compare import final_plan, rows
from tests.sites import INT_MAX, INT_MIN
from threadlens.operators.joins import (
    find_hot_keys,
    hot_key_condition,
    lookup_join,
    salted_join,
)
from threadlens.operators.ranking import running_total, top_per_group, weighted_medians
from threadlens.runtime import cut_lineage, create_small_dataframe

KEY_COLUMNS = ["key"]


@pytest.fixture
def skewed(spark):
    """A third of the rows have key 7, a sixth have a null key, and the rest have unique keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END"
    return spark.range(0, 30_000, 1, 8).selectExpr(
        f"{key_expr} AS key", "id AS payload"
    )


@pytest.fixture
def names(spark):
    return spark.range(0, 30_000, 7).selectExpr("id AS key", "-id AS name")


def test_only_frequent_keys_are_detected_as_hot(skewed, names):
    hot_rows = skewed.filter(
        hot_key_condition(KEY_COLUMNS, find_hot_keys(skewed, KEY_COLUMNS))
    )
    assert rows(hot_rows.select("key").distinct()) == [(7,), (None,)]
    assert not find_hot_keys(names, KEY_COLUMNS)
    assert not find_hot_keys(names.limit(0), KEY_COLUMNS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("no_broadcasts")
def test_salted_lookup_matches_plain_join(skewed, names, how):
    assert rows(lookup_join(skewed, names, KEY_COLUMNS, how)) == rows(
        skewed.join(names, KEY_COLUMNS, how)
    )


def test_salted_inner_join_supports_hot_keys_on_both_sides(spark):
    left = spark.range(6000).selectExpr("if(id < 3000, 4000, id) AS key", "id AS a")
    right = spark.range(6000).selectExpr("if(id < 3000, 5000, id) AS key", "id AS b")
    left_hot = find_hot_keys(left, KEY_COLUMNS)
    right_hot = find_hot_keys(right, KEY_COLUMNS)
    assert left_hot and right_hot
    expected = rows(left.join(right, KEY_COLUMNS))
    assert (
        rows(
            salted_join(
                left, right, KEY_COLUMNS, "inner", left_hot, right_hot | left_hot
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="inner"):
        salted_join(left, right, KEY_COLUMNS, "left", left_hot, right_hot)


def test_mismatched_join_key_types_are_rejected(skewed, names):
    with pytest.raises(TypeError, match="same type"):
        salted_join(
            skewed,
            names.selectExpr("int(key)"),
            KEY_COLUMNS,
            "left",
            find_hot_keys(skewed, KEY_COLUMNS),
        )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
@pytest.mark.usefixtures("no_broadcasts", "fixed_partitions")
def test_salting_balances_partitions(spark, names, payload):
    one_key = spark.range(0, 30_000, 1, 1).selectExpr(
        "7L AS key", f"{payload} AS payload"
    )
    joined = lookup_join(one_key, names, KEY_COLUMNS, "left").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_sizes = Counter(row.task for row in joined.collect())
    assert (
        partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 30_000 / 4
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_salting_is_independent_of_row_order_within_partitions(skewed, names):
    hot_keys = find_hot_keys(skewed, KEY_COLUMNS)

    def get_partition_assignments(order):
        reordered = cut_lineage(skewed.sortWithinPartitions(order))
        joined = salted_join(reordered, names, KEY_COLUMNS, "left", hot_keys)
        return rows(joined.selectExpr("*", "spark_partition_id()"))

    assert get_partition_assignments(asc("payload")) == get_partition_assignments(
        desc("payload")
    )


def test_lookup_join_broadcasts_only_within_row_limit(
    skewed, names, no_broadcasts, monkeypatch
):
    assert "Broadcast" not in final_plan(lookup_join(skewed, names, KEY_COLUMNS))
    monkeypatch.setattr("threadlens.operators.joins.MAX_BROADCAST_ROWS", names.count())
    assert "BroadcastHashJoin" in final_plan(lookup_join(skewed, names, KEY_COLUMNS))


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.usefixtures("fixed_partitions")
def test_running_totals_continue_across_partitions(spark, keys):
    amounts = spark.range(5000).selectExpr(
        "int(id % 10 = 0) AS key", "-id AS at", "id % 4 AS n"
    )
    partition_by = "PARTITION BY key" if keys else ""
    cumsum = f"sum(n) OVER ({partition_by} ORDER BY at)"
    total = f"sum(n) OVER ({partition_by})"
    expected = amounts.selectExpr("*", cumsum, total)
    assert rows(running_total(amounts, keys, ["at"], "n")) == rows(expected)


@pytest.mark.parametrize("size", [0, 3, 1500])
def test_top_per_group_supports_any_size(spark, size):
    df = spark.range(4000).selectExpr("id % 2 AS key", "id")
    expected = [(key, key + 2 * n, n + 1) for key in (0, 1) for n in range(size)]
    assert rows(top_per_group(df, KEY_COLUMNS, ["id"], size)) == expected


def test_weighted_medians_are_exact_and_truncate_toward_zero(spark):
    rng = random.Random(0)
    weighted = [
        (
            key,
            rng.randint(*rng.choice([(-5, 5), (INT_MIN, INT_MAX)])),
            rng.randint(1, 4),
        )
        for key in range(200)
        for _ in range(rng.randint(1, 8))
    ]
    weighted += [(-1, -3, 1), (-1, -4, 1), (-2, INT_MAX, 1), (-2, INT_MAX - 1, 1)]
    groups = {}
    for key, value, weight in weighted:
        groups.setdefault(key, []).extend([value] * weight)
    df = create_small_dataframe(spark, weighted, "key INT, value INT, weight BIGINT")
    actual = dict(rows(weighted_medians(df, KEY_COLUMNS, "value", "median")))
    assert actual == {
        key: int(statistics.median(values)) for key, values in groups.items()
    }
