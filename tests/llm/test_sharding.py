"""Tests for Karmarkar-Karp differencing and size-balanced shards that co-locate duplicate texts."""

import heapq
import random
import zlib
from collections import defaultdict

import pytest

from tests.compare import rows
from tests.llm.samples import EDGE_CASE_TEXTS, read_texts
from threadlens import SettingsError
from threadlens.llm import queries
from threadlens.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)


def shard_loads(sizes, initial_loads):
    loads = list(initial_loads)
    for size, shard in zip(
        sizes, partition_by_differencing(sizes, initial_loads), strict=True
    ):
        loads[shard] += size
    return loads


def reference_loads(sizes, num_shards):
    """Return sorted shard loads from Karmarkar-Karp differencing on dense lists of subset sums."""
    heap = [(-size, [size] + [0] * (num_shards - 1)) for size in sizes]
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[1]
        right = heapq.heappop(heap)[1]
        sums = sorted(map(sum, zip(left, reversed(right))), reverse=True)
        heapq.heappush(heap, (sums[-1] - sums[0], sums))
    return sorted(heap[0][1])


def validated_shard_loads(texts, assignments):
    """Validate sizes, checksums, slots and co-location, then return the sorted byte sizes of non-empty shards."""
    assert [row[0] for row in assignments] == sorted(texts)
    shard_by_content = {}
    loads = defaultdict(int)
    next_slots = defaultdict(int)
    for doc_id, size, checksum, shard, slot in assignments:
        content = (texts[doc_id] or "").encode()
        assert (size, checksum, slot) == (
            len(content) + 1,
            zlib.crc32(content),
            next_slots[shard],
        )
        assert shard_by_content.setdefault(content, shard) == shard
        loads[shard] += size
        next_slots[shard] += 1
    return sorted(loads.values())


def test_differencing_beats_greedy_partitioning_on_classic_example():
    assert sorted(shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]


@pytest.mark.parametrize("shards", [1, 2, 3, 16])
@pytest.mark.parametrize("items", [1, 5, 200])
def test_sparse_differencing_matches_dense_reference(shards, items):
    sizes = random.Random(items).sample(range(1, 10**15), items)
    assert sorted(shard_loads(sizes, [0] * shards)) == reference_loads(sizes, shards)


def test_assigns_items_to_least_loaded_shards():
    assert shard_loads([5, 5, 5, 5], [100, 0, 10]) == [100, 15, 15]


def test_assigns_and_writes_edge_case_documents(spark, odd_docs, output):
    assignments_df = assign_shards(odd_docs, shards=4)
    assert len(validated_shard_loads(EDGE_CASE_TEXTS, rows(assignments_df))) == 4
    write_shards(odd_docs, assignments_df, output)
    assert rows(
        spark.read.parquet(output).select("doc_id", "text", "shard", "slot")
    ) == [
        (doc_id, EDGE_CASE_TEXTS[doc_id] or "", shard, slot)
        for doc_id, _, _, shard, slot in rows(assignments_df)
    ]


def test_balances_shards_across_many_cells_with_skewed_duplicate_group(corpus):
    rng = random.Random(0)
    texts = {
        doc_id: f"{doc_id}{'.' * rng.randrange(600)}"
        for doc_id in range(4500)
        if doc_id % 3
    }
    texts |= dict.fromkeys(range(0, 4500, 3), "hot" * 99)
    assignments = rows(assign_shards(corpus(texts), shards=6, cell_groups=400))
    *other_loads, hot_shard_load = validated_shard_loads(texts, assignments)
    assert hot_shard_load == 1500 * 298 and other_loads[-1] - other_loads[0] <= 4
    assert (
        rows(assign_shards(corpus(texts).repartition(7), shards=6, cell_groups=400))
        == assignments
    )


def test_handles_few_or_no_groups_and_rejects_zero_shards(corpus):
    texts = {1: "a", 2: "b", 3: "a"}
    assert validated_shard_loads(
        texts, rows(assign_shards(corpus(texts), shards=16))
    ) == [2, 4]
    assert rows(assign_shards(corpus([]), shards=16)) == []
    with pytest.raises(SettingsError):
        assign_shards(corpus([]), shards=0)


def test_balanced_shards_query_produces_sixteen_shards_of_near_equal_size(
    spark, medium_site
):
    assignments_df = queries.balanced_shards(spark, medium_site)
    assert rows(assignments_df.select("law", "grown_shard").distinct()) == [
        ("bytes", None)
    ]
    loads = validated_shard_loads(
        read_texts(medium_site), rows(assignments_df.drop("law", "grown_shard"))
    )
    assert len(loads) == 16 and loads[-1] - loads[0] < 10
