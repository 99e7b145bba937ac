"""Tests for content-defined chunking and the exact and substring deduplication built on it."""

import hashlib
import random
import re
from collections import defaultdict, deque
from functools import partial
from itertools import pairwise

import pytest

from tests.compare import assert_matches_sql, final_plan, rows
from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from threadlens.llm import queries
from threadlens.llm.chunking import GEAR_TABLE, ChunkSizes, chunk_bounds
from threadlens.llm.exact_dedup import find_exact_copies
from threadlens.llm.substring_dedup import remove_repeated_passages

SMALL_CHUNK_SIZES = ChunkSizes(8, 32, 64)


def reference_chunk_bounds(content, sizes, cut_cycles):
    """Compute chunk boundaries by updating the rolling hash one byte at a time."""
    bounds = [0]
    rolling_hash = 0
    recent_hashes = deque(maxlen=32)
    for end, byte in enumerate(content, start=1):
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        size = end - bounds[-1]
        is_candidate = rolling_hash * (sizes.usual - sizes.least) < 2**16
        is_candidate |= cut_cycles and rolling_hash == min(recent_hashes, default=None)
        recent_hashes.append(rolling_hash)
        if (
            (is_candidate and size >= sizes.least)
            or size == sizes.greatest
            or end == len(content)
        ):
            bounds.append(end)
    return bounds


def split_chunks(content):
    return [
        content[start:stop]
        for start, stop in pairwise(chunk_bounds(content, SMALL_CHUNK_SIZES))
    ]


def expected_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("key", EDGE_CASE_TEXTS)
@pytest.mark.parametrize("cut_cycles", [False, True])
def test_chunk_bounds_match_reference_rolling_hash(key, cut_cycles):
    content = (EDGE_CASE_TEXTS[key] or "").encode()
    assert chunk_bounds(
        content, SMALL_CHUNK_SIZES, cut_cycles
    ) == reference_chunk_bounds(content, SMALL_CHUNK_SIZES, cut_cycles)


def test_insertion_changes_only_nearby_chunks():
    content = random_text(1, 2000).encode()
    modified = b"new " + content[:5000] + b"inserted" + content[5000:]
    assert (
        len(set(split_chunks(modified)) - set(split_chunks(content)))
        <= 6
        < len(split_chunks(content)) / 50
    )


def test_exact_dedup_handles_edge_case_documents(odd_docs):
    assert rows(find_exact_copies(odd_docs)) == expected_duplicates(EDGE_CASE_TEXTS)


def test_exact_dedup_normalises_only_ascii_whitespace(corpus):
    variants = ["a b", "a\t\n b", " a b", "\ra b", "a b ", "a\u00a0b", "A b", "a\x1cb"]
    texts = dict(enumerate(variants))
    assert rows(find_exact_copies(corpus(texts))) == expected_duplicates(texts)


def test_hash_collisions_do_not_merge_distinct_texts(corpus):
    texts = {doc_id: f"text {doc_id % 700}" for doc_id in range(1000)}
    assert rows(
        find_exact_copies(corpus(texts), identifier_bytes=1)
    ) == expected_duplicates(texts)


@pytest.mark.usefixtures("no_broadcasts")
def test_exact_dedup_salts_skewed_keys_and_excludes_text_from_join(corpus):
    texts = {doc_id: f"text {doc_id if doc_id % 3 else 0}" for doc_id in range(6000)}
    duplicates = find_exact_copies(corpus(texts))
    assert rows(duplicates) == expected_duplicates(texts)
    assert "left_salt" in final_plan(duplicates) and "text#" not in final_plan(
        duplicates
    )


def test_exact_copies_query_matches_sql(spark, medium_site):
    duplicates = queries.exact_copies(spark, medium_site)
    assert_matches_sql(duplicates, medium_site, queries.EXACT_COPIES_SQL)


def assert_only_duplicate_spans_removed(texts, cleaned):
    """Assert that each removed span occurs earlier, up to whitespace, and the rest is unchanged."""
    normalise = partial(re.sub, rb"\s+", b" ")
    assert [row[0] for row in cleaned] == sorted(texts)
    seen_content = b""
    for doc_id, text, spans, removed_bytes, _ in cleaned:
        original = remaining = (texts[doc_id] or "").encode()
        for start, stop in reversed([tuple(span.values()) for span in spans]):
            assert normalise(original[start:stop]) in seen_content + normalise(
                original[: stop - 1]
            )
            remaining = remaining[:start] + remaining[stop:]
        assert (text.encode(), removed_bytes) == (
            remaining,
            len(original) - len(remaining),
        )
        seen_content += normalise(original)


def test_removes_fifty_word_duplicates_at_any_offset_and_keeps_first_occurrence(corpus):
    rng = random.Random(0)
    passages = [random_text(f"p{index}", 51) for index in range(100)]
    texts = {
        doc_id: f"{random_text(doc_id, rng.randrange(80))} {passages[doc_id % 100]} {random_text(-doc_id - 1)}"
        for doc_id in range(300)
    }
    texts |= {
        doc_id: f"{random_text(doc_id)} {random_text('motto', 8)} {random_text(-doc_id - 1)}"
        for doc_id in range(300, 400)
    }
    cleaned = rows(remove_repeated_passages(corpus(texts)))
    assert_only_duplicate_spans_removed(texts, cleaned)
    assert [doc_id for doc_id, _, removed, *_ in cleaned if removed] == list(
        range(100, 300)
    )
    assert [doc_id for doc_id, *_, shared_bytes in cleaned if shared_bytes] == list(
        range(300)
    )
    assert all(
        set(text.split()) <= set(texts[doc_id].split()) for doc_id, text, *_ in cleaned
    )


def test_removes_passage_of_single_repeated_word(corpus):
    words = sorted(
        {word for word in random_text("chant", 150).split() if len(word) > 2}
    )
    texts = {
        doc_id: f"{random_text(doc_id)} {' '.join([word] * 51)} {random_text(-doc_id - 1)}"
        for doc_id, word in enumerate(words * 2)
    }
    cleaned = rows(remove_repeated_passages(corpus(texts)))
    assert_only_duplicate_spans_removed(texts, cleaned)
    assert all(removed for _, _, removed, *_ in cleaned)
    assert all(
        random_text(doc_id) in text and random_text(-doc_id - 1) in text
        for doc_id, text, *_ in cleaned
    )


def test_removes_rewrapped_duplicates_and_keeps_repeated_indentation(corpus):
    passage = random_text("wrapped", 60)
    indent = " " * 500
    texts = {
        doc_id: f"{random_text(doc_id)}\n\n{passage.replace(' ', separator)}\t{random_text(-doc_id - 1)}"
        for doc_id, separator in enumerate([" ", "\n", "\r\n    ", "  "])
    }
    texts |= {
        doc_id: f"{random_text(doc_id)}{indent}a{indent}b{indent}{random_text(-doc_id - 1)}"
        for doc_id in (4, 5)
    }
    cleaned = rows(remove_repeated_passages(corpus(texts)))
    assert_only_duplicate_spans_removed(texts, cleaned)
    assert [doc_id for doc_id, _, removed, *_ in cleaned if removed] == [1, 2, 3]
    assert all(
        random_text(doc_id) in text and random_text(-doc_id - 1) in text
        for doc_id, text, *_ in cleaned
    )


def test_substring_dedup_handles_edge_case_documents(odd_docs):
    cleaned = rows(remove_repeated_passages(odd_docs))
    assert_only_duplicate_spans_removed(EDGE_CASE_TEXTS, cleaned)
    cleaned_texts = {doc_id: text for doc_id, text, *_ in cleaned}
    assert (cleaned_texts[-7], cleaned_texts[4], cleaned_texts[5]) == ("", "", "")
    assert all(
        cleaned_texts[doc_id] == EDGE_CASE_TEXTS[doc_id] for doc_id in (3, 6, 9, 10)
    )
    assert 0 < len(cleaned_texts[8]) < len(EDGE_CASE_TEXTS[8]) / 2


@pytest.mark.usefixtures("no_broadcasts")
def test_substring_dedup_salts_skewed_keys(corpus):
    texts = {doc_id: random_text("everywhere", 20) for doc_id in range(2000)}
    cleaned = remove_repeated_passages(corpus(texts))
    assert rows(cleaned.filter("text != ''").select("doc_id")) == [(0,)]
    assert "left_salt" in final_plan(cleaned)


@pytest.mark.parametrize("operator", [find_exact_copies, remove_repeated_passages])
@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_table_and_null_text(corpus, operator, texts):
    assert operator(corpus(texts)).count() == len(texts)
