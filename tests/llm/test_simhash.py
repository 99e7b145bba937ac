"""Tests for SimHash fingerprints and near-duplicate components, checked against all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests import brute_force
from tests.compare import rows
from tests.counters import measure_scan_and_shuffle
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, read_texts
from threadlens import SettingsError
from threadlens.llm import queries, simhash
from threadlens.llm.batches import RaggedArray
from threadlens.llm.simhash import find_near_duplicates, fingerprint, link_fingerprints
from threadlens.runtime import create_small_dataframe


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_radius(fingerprints, radius):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count() <= radius
    ]


def expected_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = brute_force.components(pairs_within_hamming_radius(fingerprints, 3))
    return [
        (doc_id, fingerprints[doc_id], components.get(doc_id, doc_id))
        for doc_id in sorted(texts)
    ]


def collect_unsigned_fingerprints(groups_df):
    return [
        (doc_id, bits % 2**64, component) for doc_id, bits, component in rows(groups_df)
    ]


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "ONE two", "a b c d", "É É É É", "a\u00a0b c\x1cd"]
)
def test_fingerprint_handles_short_texts_ties_case_and_whitespace(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_links_respect_radius_and_match_brute_force_components(spark, radius):
    rng = random.Random(radius)
    base_values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    values = set(base_values)
    for base_value in base_values + base_values[:3] * 40:
        values.add(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = {value - 2**63: value - 2**63 for value in values}
    links = rows(
        link_fingerprints(
            create_small_dataframe(spark, zip(fingerprints), "fingerprint BIGINT"),
            radius,
        )
    )
    assert all(((left ^ right) % 2**64).bit_count() <= radius for left, right in links)
    assert brute_force.components(links) == brute_force.components(
        pairs_within_hamming_radius(fingerprints, radius)
    )


def make_fingerprint_pairs(bit_position_sets):
    """For each set of bit positions, pair a random fingerprint with a copy that has those bits flipped."""
    rng, pairs = random.Random(0), []
    for bit_positions in bit_position_sets:
        original = rng.getrandbits(64)
        flipped = original ^ sum(1 << bit for bit in bit_positions)
        pairs.append(frozenset([original - 2**63, flipped - 2**63]))
    return pairs


def collect_fingerprint_links(spark, pairs, radius):
    fingerprints_df = create_small_dataframe(
        spark, zip(set().union(*pairs)), "fingerprint BIGINT"
    )
    return set(map(frozenset, rows(link_fingerprints(fingerprints_df, radius))))


def test_links_all_three_bit_differences_without_shuffling_variants(spark):
    pairs = make_fingerprint_pairs(combinations(range(64), 3))
    links, _, shuffle_size = measure_scan_and_shuffle(
        spark, lambda: collect_fingerprint_links(spark, pairs, 3)
    )
    assert links == set(pairs)
    assert 0 < shuffle_size / (2 * len(pairs)) < 300


@pytest.mark.parametrize("radius", range(1, simhash.MAX_RADIUS + 1))
def test_links_pairs_within_radius_across_many_buckets(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "_FLIPS_PER_BUCKET", 7**radius)
    rng = random.Random(radius)
    distances = [*range(1, radius + 2)] * 20
    pairs = make_fingerprint_pairs(
        rng.sample(range(64), distance) for distance in distances
    )
    expected = {pair for pair, distance in zip(pairs, distances) if distance <= radius}
    assert collect_fingerprint_links(spark, pairs, radius) == expected


@pytest.mark.parametrize("shift", [0, 20, 40])
def test_similar_fingerprints_do_not_skew_buckets(shift):
    fingerprints = np.random.default_rng(0).choice(2**24, 5000, replace=False) << shift
    hamming_ball = simhash._build_hamming_ball(3, 10**7)
    (batch,) = simhash._route_fingerprints_to_buckets(
        hamming_ball, [pa.record_batch({"fingerprint": fingerprints})]
    )
    payloads = RaggedArray.of(batch["parcel"], "u8")
    variant_counts = [
        len(simhash._emit_variants(payloads.row(index), bucket, hamming_ball)[0])
        for index, bucket in enumerate(batch["bucket"].to_pylist())
    ]
    assert len(variant_counts) > 500 and max(variant_counts) < sum(variant_counts) / 50


def test_groups_successive_small_edits_transitively(corpus):
    words = random_text("chain", 3000).split()
    texts = {}
    for doc_id in random.Random(0).sample(range(60), 60):
        words[doc_id * 50] = f"edit{doc_id}"
        texts[doc_id] = " ".join(words)
    expected = expected_groups(texts)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert (
        collect_unsigned_fingerprints(find_near_duplicates(corpus(texts))) == expected
    )


def test_handles_edge_case_documents(odd_docs):
    assert collect_unsigned_fingerprints(
        find_near_duplicates(odd_docs)
    ) == expected_groups(EDGE_CASE_TEXTS)


def test_handles_null_texts_and_duplicate_ids_across_many_buckets(
    odd_docs, monkeypatch
):
    monkeypatch.setattr(simhash, "_FLIPS_PER_BUCKET", 1)
    assert collect_unsigned_fingerprints(
        find_near_duplicates(odd_docs.union(odd_docs))
    ) == expected_groups(EDGE_CASE_TEXTS)


def test_handles_empty_input_and_rejects_negative_radius(corpus):
    assert rows(find_near_duplicates(corpus([]))) == []
    with pytest.raises(SettingsError):
        find_near_duplicates(corpus([]), radius=-1)


def test_near_copies_query_matches_brute_force(spark, small_site):
    assert rows(queries.near_copies(spark, small_site)) == [
        (doc_id, f"{bits:016x}", component)
        for doc_id, bits, component in expected_groups(read_texts(small_site))
    ]
