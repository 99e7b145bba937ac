"""Assign documents to shards of near-equal byte size using Karmarkar-Karp differencing.

Documents with identical text form an indivisible group. Groups are assigned in a few waves, from
largest to smallest. Each wave is hash-partitioned into cells of bounded size, and each cell is
balanced in its own task, together with its share of the imbalance left by earlier waves. Small
groups thus correct the skew left by large ones, and only the shard loads are carried between
waves. For a corpus that fits in one cell, this is exactly the classic algorithm.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from threadlens.errors import SettingsError
from threadlens.llm.corpus import texts
from threadlens.operators.joins import skew_join
from threadlens.operators.ranking import running_total
from threadlens.runtime import cut_lineage

# Groups in the same size class differ in size by less than a factor of 16.
_SIZE_CLASS_EXPR = "length(hex(bytes))"

_MIN_GROUPS_PER_SHARD = 64


class _Wave(NamedTuple):
    lightest: int
    heaviest: int
    groups: int
    bytes: int


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return the shard index of each item, given the existing shard ``loads``.

    Each item starts as its own partial partition, and the loads form one more. The two with the
    largest spread are merged, pairing the largest subset of one with the smallest of the other,
    until one remains. Ties in spread are broken by item order.
    """
    num_shards, num_items = len(loads), len(sizes)

    def make_heap_entry(subsets: list[tuple[int, int]]) -> tuple:
        """Build a heap entry from a partition's non-empty subsets, each ``(bytes, highest member)``."""
        subsets.sort(reverse=True)
        min_size = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_size - subsets[0][0], subsets[0][1], subsets

    heap = [make_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, num_items + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    parents = list(range(num_items + num_shards))
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        # The largest subsets on each side line up with the other side's empty ones and stay unchanged.
        left_unpaired = num_shards - len(right)
        right_unpaired = num_shards - len(left)
        merged = left[:left_unpaired] + right[:right_unpaired]
        for (size_a, root_a), (size_b, root_b) in zip(
            left[left_unpaired:], reversed(right[right_unpaired:])
        ):
            parents[min(root_a, root_b)] = max(root_a, root_b)
            merged.append((size_a + size_b, max(root_a, root_b)))
        heapq.heappush(heap, make_heap_entry(merged))
    for item in reversed(range(num_items)):
        parents[item] = parents[parents[item]]
    return [root - num_items for root in parents[:num_items]]


def assign_shards(docs: DataFrame, shards: int, cell_groups: int = 16_384) -> DataFrame:
    """Return each document's ``size``, ``text_crc32``, ``shard`` and ``slot`` within that shard.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Slots start at 0 and follow
    ``doc_id`` order. Each task balances about ``cell_groups`` groups at a time. A group larger than
    the average shard gets its own shard. With fewer groups than shards, some shards stay empty.

    Null and empty texts form one group. Ties in group size are broken by digest, so the result is
    deterministic. See ``corpus`` for null and duplicate ids, extra columns and empty tables.
    """
    if shards < 1:
        raise SettingsError(f"the number of shards must be positive, got {shards}")
    doc_stats = cut_lineage(
        texts(docs).selectExpr(
            "doc_id",
            "octet_length(text) + 1L AS size",
            "crc32(text) AS text_crc32",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    groups = cut_lineage(doc_stats.groupBy("digest").agg(expr("sum(size) AS bytes")))
    group_shards = _assign_groups_to_shards(
        groups, shards, max(cell_groups, _MIN_GROUPS_PER_SHARD * shards)
    )
    assigned = cut_lineage(
        skew_join(doc_stats, group_shards, ["digest"]).drop("digest")
    )
    return running_total(assigned, ["shard"], ["doc_id"], "1").selectExpr(
        "doc_id", "size", "text_crc32", "shard", "through - 1 AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write the texts to a new ``folder`` as Parquet, partitioned by shard and sorted by slot."""
    assigned = texts(docs).join(assignment.select("doc_id", "shard", "slot"), "doc_id")
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, cell_groups: int
) -> DataFrame:
    loads = [0] * shards
    assignments = [groups.selectExpr("*", "0 AS shard").limit(0)]
    for wave in _plan_waves(groups, cell_groups):
        assignments.append(
            cut_lineage(_assign_wave_to_shards(groups, wave, loads, cell_groups))
        )
        added_bytes = dict(assignments[-1].groupBy("shard").sum("bytes").collect())
        loads = [load + added_bytes.get(shard, 0) for shard, load in enumerate(loads)]
    return reduce(DataFrame.union, assignments).drop("bytes")


def _plan_waves(groups: DataFrame, cell_groups: int) -> list[_Wave]:
    """Plan one wave per size class, largest first, merging adjacent classes that fit in one cell."""
    class_stats = (
        groups.groupBy(expr(_SIZE_CLASS_EXPR))
        .agg(F.count("*"), F.sum("bytes"))
        .collect()
    )
    waves: list[_Wave] = []
    for size_class, count, size in sorted(class_stats, reverse=True):
        if waves and waves[-1].groups + count <= cell_groups:
            last = waves.pop()
            waves.append(
                _Wave(size_class, last.heaviest, last.groups + count, last.bytes + size)
            )
        else:
            waves.append(_Wave(size_class, size_class, count, size))
    return waves


def _assign_wave_to_shards(
    groups: DataFrame, wave: _Wave, loads: list[int], cell_groups: int
) -> DataFrame:
    return (
        groups.filter(f"{_SIZE_CLASS_EXPR} BETWEEN {wave.lightest} AND {wave.heaviest}")
        .groupBy(
            expr(f"pmod(xxhash64(digest), {math.ceil(wave.groups / cell_groups)})")
        )
        .applyInArrow(
            lambda cell: _assign_cell_to_shards(cell, loads, wave.bytes),
            "digest BINARY, bytes BIGINT, shard INT",
        )
    )


def _assign_cell_to_shards(
    cell: pa.Table, loads: Sequence[int], wave_bytes: int
) -> pa.Table:
    cell = cell.select(["digest", "bytes"]).sort_by("digest")
    sizes = cell["bytes"].to_pylist()
    cell_bytes, min_load = sum(sizes), min(loads)
    imbalance = [(load - min_load) * cell_bytes // wave_bytes for load in loads]
    return cell.append_column(
        "shard", pa.array(partition_by_differencing(sizes, imbalance), pa.int32())
    )
