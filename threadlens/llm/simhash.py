"""Cluster near-duplicates with a meet-in-the-middle search over SimHash fingerprints (Charikar 2002).

Two fingerprints within a given Hamming radius share a variant halfway between them. Each distinct
fingerprint therefore emits all variants within half the radius, and equal variants are grouped.
An odd radius ``2h + 1`` needs one extra bit flip on one side. Of ``2h + 1`` differing bits,
``h + 1`` lie in the same half of the fingerprint, and one of the two sides has the lowest of these
set, so only those flips need to be added. Radius 3 then takes about 560 variants instead of 2,081.

Only fingerprints are shuffled; variants are generated afterwards, within each bucket. The 64 bits
are split into stripes, whose parities form a variant's bucket id. A flip changes those parities in
the same way for every fingerprint, and many flips have the same effect, so a fingerprint has
variants in few buckets and is replicated once to each. Every bit contributes to the bucket id, so
even a large cluster of near-duplicates spreads across buckets. A variant cannot become a hot key,
because at most one fingerprint produces it per flip.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from threadlens.errors import SettingsError
from threadlens.llm.batches import (
    Batches,
    RaggedArray,
    as_bytes,
    run_offsets,
    slice_batches,
)
from threadlens.llm.corpus import texts
from threadlens.operators.components import connected_components
from threadlens.operators.joins import skew_join
from threadlens.runtime import cut_lineage, get_shuffle_partitions

HASH_SEED = 42

# Beyond this radius a fingerprint would emit hundreds of thousands of variants.
MAX_RADIUS = 6

_SHINGLES_PER_VOTE = 1 << 16
_COPIES_PER_BATCH = 1 << 20
_FLIPS_PER_BUCKET = 1 << 21
_FLIPS_PER_TASK = 1 << 27

_HALVES = (range(32), range(32, 64))


class _HammingBall(NamedTuple):
    """XOR masks that generate variants, ordered by bit count. The first ``inner`` always apply.

    For each flip, ``needs`` holds the bit that a fingerprint must have set, if any, and ``moves``
    holds the XOR delta between the bucket ids of the variant and the fingerprint.
    """

    radius: int
    flips: np.ndarray
    inner: int
    needs: np.ndarray
    stripes: list[int]
    moves: np.ndarray


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``radius`` bits are linked, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Fingerprints are deduplicated before the search.
    Null, empty and blank texts have fingerprint 0, which is linked like any other. See ``corpus``
    for null and duplicate ids, extra columns and empty tables.
    """
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise SettingsError(
            f"shingles need a word, and the radius must be from 0 to {MAX_RADIUS}"
        )
    fingerprints = cut_lineage(
        texts(docs).mapInArrow(
            partial(_compute_fingerprints, shingle_words),
            "doc_id BIGINT, fingerprint BIGINT",
        )
    )
    nodes = cut_lineage(
        fingerprints.groupBy("fingerprint").agg(expr("min(doc_id) AS node"))
    )
    edges = (
        link_fingerprints(nodes, radius)
        .join(nodes.toDF("anchor", "anchor_node"), "anchor")
        .join(nodes, "fingerprint")
    )
    components = connected_components(edges.select("anchor_node", "node"))
    labels = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    return skew_join(fingerprints, labels, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    hash_bytes = np.fromiter(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_VOTE]).reshape(
            -1, 64
        )
        votes += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * votes > len(hash_bytes)).tobytes(), signed=True
    )


def link_fingerprints(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return verified ``(anchor, fingerprint)`` edges connecting fingerprints within ``radius`` bits.

    Fingerprints that share a variant are paired only with the anchor, the one nearest that variant.
    The anchor is within the radius of them all, so the components match an all-pairs comparison.
    """
    spark = distinct_fingerprints.sparkSession
    count = distinct_fingerprints.count()
    ball = _build_hamming_ball(radius, count)
    num_partitions = max(
        get_shuffle_partitions(spark), count * len(ball.flips) // _FLIPS_PER_TASK
    )
    return (
        distinct_fingerprints.select("fingerprint")
        .repartition(num_partitions, "fingerprint")
        .mapInArrow(
            partial(_route_fingerprints_to_buckets, ball),
            "bucket BIGINT, parcel BINARY",
        )
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_pairs_in_bucket(bucket, ball),
            "anchor BIGINT, fingerprint BIGINT",
        )
        .distinct()
    )


def _compute_fingerprints(
    shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _bit_mask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _build_hamming_ball(radius: int, num_fingerprints: int) -> _HammingBall:
    half_radius, is_odd = divmod(radius, 2)
    inner = [
        bits
        for num_bits in range(half_radius + 1)
        for bits in combinations(range(64), num_bits)
    ]
    outer = (
        [bits for half in _HALVES for bits in combinations(half, half_radius + 1)]
        if is_odd
        else []
    )
    flips = np.array([_bit_mask(bits) for bits in inner + outer], np.uint64)
    required_bits = np.array(
        [0] * len(inner) + [1 << min(bits) for bits in outer], np.uint64
    )

    bucket_bits = (num_fingerprints * len(flips) // _FLIPS_PER_BUCKET).bit_length()
    stripes = [
        _bit_mask(half[start::count])
        for half, count in zip(_HALVES, (math.ceil(bucket_bits / 2), bucket_bits // 2))
        for start in range(count)
    ]
    return _HammingBall(
        radius,
        flips,
        len(inner),
        required_bits,
        stripes,
        _compute_bucket_ids(flips, stripes),
    )


def _compute_bucket_ids(values: np.ndarray, stripes: list[int]) -> np.ndarray:
    """Return each value's bucket id, made up of one parity bit per stripe."""
    buckets = np.zeros(len(values), np.int64)
    for stripe in stripes:
        buckets = 2 * buckets + np.bitwise_count(values & stripe) % 2
    return buckets


def _route_fingerprints_to_buckets(
    ball: _HammingBall, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per bucket, packing the fingerprints that a flip maps into it."""
    deltas = np.unique(ball.moves)
    step = max(1, _COPIES_PER_BATCH // len(deltas))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            fingerprints = (
                batch["fingerprint"].slice(start, step).to_numpy().view(np.uint64)
            )
            buckets = (
                _compute_bucket_ids(fingerprints, ball.stripes)[:, None] ^ deltas
            ).ravel()
            order = np.argsort(buckets, kind="stable")
            payloads = RaggedArray(
                np.repeat(fingerprints, len(deltas))[order], run_offsets(buckets[order])
            )
            yield pa.record_batch(
                {
                    "bucket": buckets[order[payloads.offsets[:-1]]],
                    "parcel": payloads.to_binary(),
                }
            )


def _emit_variants(
    fingerprints: np.ndarray, bucket: int, ball: _HammingBall
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variants of ``fingerprints`` that fall in ``bucket``, and the flip index of each."""
    deltas = _compute_bucket_ids(fingerprints, ball.stripes) ^ bucket
    variants, flip_ids = [], []
    for delta in np.unique(deltas):
        sources = fingerprints[deltas == delta, None]
        matching_flip_ids = np.flatnonzero(ball.moves == delta)
        emit_mask = ~sources & ball.needs[matching_flip_ids] == 0
        variants.append((sources ^ ball.flips[matching_flip_ids])[emit_mask])
        flip_ids.append(np.broadcast_to(matching_flip_ids, emit_mask.shape)[emit_mask])
    return np.concatenate(variants), np.concatenate(flip_ids)


def _find_pairs_in_bucket(bucket: pa.Table, ball: _HammingBall) -> pa.Table:
    fingerprints = RaggedArray.of(bucket["parcel"].combine_chunks(), "u8").values
    variants, flip_ids = _emit_variants(fingerprints, bucket["bucket"][0].as_py(), ball)
    sorted_variants = np.sort(variants)
    duplicates = pa.array(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    collisions = np.flatnonzero(pc.is_in(variants, duplicates))
    collisions = collisions[np.lexsort((flip_ids[collisions], variants[collisions]))]

    group_offsets = run_offsets(variants[collisions])
    anchors = np.repeat(collisions[group_offsets[:-1]], np.diff(group_offsets))
    is_candidate = (collisions != anchors) & (flip_ids[anchors] < ball.inner)
    pairs = np.array([anchors[is_candidate], collisions[is_candidate]])
    left, right = variants[pairs] ^ ball.flips[flip_ids[pairs]]
    is_match = np.bitwise_count(left ^ right) <= ball.radius
    return pa.table(
        {
            "anchor": left[is_match].view(np.int64),
            "fingerprint": right[is_match].view(np.int64),
        }
    )
