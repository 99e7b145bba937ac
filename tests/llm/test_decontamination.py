"""Tests for the latent space, match verification, and recall on injected and brute-force leaks."""

import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_benchmark_leaks
from tests.compare import rows
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, read_rows, read_texts
from threadlens.llm import decontamination, latent_space, queries
from threadlens.llm.decontamination import (
    BenchmarkItem,
    LeakSearchConfig,
    find_leaks,
    flag_contaminated,
)
from threadlens.llm.latent_space import (
    count_terms,
    split_passages,
    fit_latent_space,
    hash_words,
)
from threadlens.runtime import create_small_dataframe

# Synthetic benchmark items.
BENCHMARK_ITEMS = {
    item_id: random_text(f"item {item_id}", 12 + item_id) for item_id in range(60)
}


@pytest.fixture
def benchmark(spark):
    return create_small_dataframe(
        spark, BENCHMARK_ITEMS.items(), "item_id BIGINT, text STRING"
    )


def reference_lcs_length(left, right):
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        previous_row = lengths[:]
        for index, right_word in enumerate(right):
            diagonal = previous_row[index] + (left_word == right_word)
            lengths[index + 1] = max(diagonal, previous_row[index + 1], lengths[index])
    return lengths[-1]


def embed_passage(seed, passage):
    return (
        f"{random_text(seed, seed % 37)} {passage} {random_text(-seed - 1, seed % 23)}"
    )


def perturb_text(text):
    """Replace every fifth word and insert a few filler words."""
    words = text.split()
    perturbed = [
        f"other{index}" if index % 5 == 2 else word for index, word in enumerate(words)
    ]
    return " ".join(
        word + " well" * (index % 9 == 4) for index, word in enumerate(perturbed)
    )


def test_word_hashes_match_iff_normalised_words_are_equal():
    texts = ["", "Ärger, ärger — “ÄRGER”!", "a" * 16 + " " + "a" * 17, "—"]
    texts.append(random_text(1, 3000, "fr") + " ¿")
    hashes = hash_words(pa.array(texts))
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(300):
        left, right = (rng.choices(range(6), k=rng.randint(1, 90)) for _ in range(2))
        lcs_ratio = BenchmarkItem(np.array(left), np.array([])).common_share(
            np.array(right)
        )
        assert lcs_ratio == reference_lcs_length(left, right) / len(left)


def test_word_overlap_prefilter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    config = LeakSearchConfig(copied_words=20)
    for _ in range(2000):
        item_words = rng.integers(200, size=rng.integers(8, 70))
        doc_words = np.arange(200, 400)
        offset, doc_start = rng.integers(130, size=2)
        doc_words[offset : offset + len(item_words)] = np.where(
            rng.random(len(item_words)) < 0.6, item_words, -1
        )
        item = BenchmarkItem(item_words, np.array([]))
        item_start = rng.integers(max(len(item_words) - 15, 1))
        lcs_ratio = item.common_share(
            item.surroundings(doc_words, doc_start - item_start)[0]
        )
        if lcs_ratio >= config.reworded_share or item.is_quoted_in(
            doc_words, doc_start, item_start, 20
        ):
            assert item.may_be_in(doc_words, doc_start - item_start, config)


def test_randomised_svd_approximates_exact_svd(corpus):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(random_text(n % 8, 20).split(), k=40)) for n in range(120)
    ]
    weighted_docs = corpus(texts).selectExpr("text", "1D AS weight")
    counts = count_terms(weighted_docs)
    terms = split_passages(hash_words(pa.array(texts))).terms
    matrix = (terms[:, :, None] == np.unique(terms)).sum(axis=1)
    assert counts.passages == len(terms)
    assert np.array_equal(counts.holding[np.unique(terms)], (matrix > 0).sum(axis=0))
    matrix = matrix * np.log((len(terms) + 2) / ((matrix > 0).sum(axis=0) + 1))
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_energy = (np.linalg.svd(matrix / norms).S[:8] ** 2).sum()
    space = fit_latent_space(weighted_docs, terms, counts, rank=8, seed=1)
    assert (
        0.99 * exact_energy
        < ((space.project(terms) / norms) ** 2).sum()
        < 1.0001 * exact_energy
    )


def test_latent_space_is_fitted_on_all_documents(corpus, benchmark, monkeypatch):
    fitted_texts = []

    def spy_on_fit(weighted_docs, *args):
        fitted_texts.extend(row.text for row in weighted_docs.collect())
        return fit_latent_space(weighted_docs, *args)

    monkeypatch.setattr(decontamination, "fit_latent_space", spy_on_fit)
    texts = [random_text(doc_id, 800) for doc_id in range(400)]
    assert find_leaks(corpus(texts), benchmark).isEmpty()
    assert sorted(fitted_texts) == sorted([*texts, *BENCHMARK_ITEMS.values()])


def test_pipeline_stage_fits_on_all_input_documents(
    spark, corpus, benchmark, output, monkeypatch
):
    row_counts = []

    def spy_on_fit(weighted_docs, *args):
        row_counts.append(weighted_docs.count())
        return fit_latent_space(weighted_docs, *args)

    monkeypatch.setattr(decontamination, "fit_latent_space", spy_on_fit)
    benchmark.write.parquet(f"{output}/benchmark.parquet")
    docs = corpus(
        [
            embed_passage(30, BENCHMARK_ITEMS[3]),
            *(random_text(seed, 800) for seed in range(400)),
        ]
    )
    clean_docs = drop_benchmark_leaks(spark, docs, output)
    assert rows(clean_docs.select("doc_id")) == [(doc_id,) for doc_id in range(1, 401)]
    assert row_counts == [401 + len(BENCHMARK_ITEMS)]


def test_multi_scan_fit_matches_exact_singular_values(corpus, monkeypatch):
    monkeypatch.setattr(latent_space, "_CELLS_PER_SCAN", 50_000)
    texts = [random_text(doc_id, 3 + doc_id) for doc_id in range(80)]
    weighted_docs = corpus(texts).selectExpr("text", "1 / (1 + doc_id % 3) AS weight")
    counts = count_terms(weighted_docs)
    passages = split_passages(hash_words(pa.array(texts)))
    terms = np.flatnonzero(counts.holding)
    matrix = (passages.terms[:, :, None] == terms).sum(axis=1)
    matrix = matrix * np.log((counts.passages + 2) / (counts.holding[terms] + 1))
    scale = (1 / (1 + passages.rows % 3) / np.linalg.norm(matrix, axis=1))[:, None]
    space = fit_latent_space(weighted_docs, terms[:300], counts, rank=300, seed=1)
    actual = np.linalg.norm(space.project(passages.terms) * scale, axis=0)
    assert actual[:100] == pytest.approx(
        np.linalg.svd(matrix[:, :300] * scale).S[:100], rel=1e-4
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 18, 9000], ids=["one block", "two blocks"]
)
def test_detects_injected_items_without_false_positives(corpus, benchmark, block_bytes):
    texts = {
        item_id: embed_passage(
            item_id, BENCHMARK_ITEMS[item_id].upper().replace(" ", ",\n")
        )
        for item_id in BENCHMARK_ITEMS
    }
    texts |= {
        100
        + item_id: embed_passage(100 + item_id, perturb_text(BENCHMARK_ITEMS[item_id]))
        for item_id in BENCHMARK_ITEMS
    }
    texts |= {
        200 + item_id: " ".join(sorted(BENCHMARK_ITEMS[item_id].split()))
        for item_id in range(20, 60)
    }
    texts |= {doc_id: random_text(doc_id, 300) for doc_id in range(300, 600)}
    leaks = find_leaks(
        corpus(texts), benchmark, replace(LeakSearchConfig(), block_bytes=block_bytes)
    )
    matches = dict(rows(leaks.select("doc_id", "item_id")))
    assert all(
        doc_id < 200 and item_id == doc_id % 100 for doc_id, item_id in matches.items()
    )
    assert set(BENCHMARK_ITEMS) <= set(matches) and len(matches) >= 1.95 * len(
        BENCHMARK_ITEMS
    )


def test_loose_paraphrase_is_flagged_only_with_answer(spark, corpus):
    question = random_text("question", 40)
    paraphrase = " ".join(question.split()[:24] + random_text("own words", 16).split())
    schema = "item_id INT, text STRING, answer STRING"
    items_df = create_small_dataframe(spark, [(7, question, "Forty-two!")], schema)
    passages = [f"{paraphrase} forty two", f"{paraphrase} forty one", question]
    texts = [
        embed_passage(seed, passage) for seed, passage in enumerate(passages, start=30)
    ]
    leaks = find_leaks(
        corpus(texts + [random_text(seed) for seed in range(100)]), items_df
    )
    assert rows(leaks.select("doc_id", "item_id", "answer_found")) == [
        (0, 7, True),
        (2, 7, False),
    ]


def test_long_partial_quote_is_flagged(spark, corpus):
    # Synthetic benchmark items.
    long_item = random_text("long item", 200).split()
    medium_item = random_text("medium item", 59).split()
    items_df = create_small_dataframe(
        spark,
        enumerate(map(" ".join, (long_item, medium_item))),
        "item_id INT, text STRING",
    )
    quotes = [
        long_item[:100],
        medium_item[:35],
        long_item[83:113],
        long_item[-40:],
        long_item[50:62],
    ]
    texts = [
        embed_passage(seed, " ".join(quote))
        for seed, quote in enumerate(quotes, start=30)
    ]
    leaks = find_leaks(
        corpus(texts + [random_text(seed) for seed in range(100)]), items_df
    )
    assert rows(leaks.select("doc_id", "item_id")) == [(0, 0), (1, 1), (2, 0), (3, 0)]


def test_short_and_unsegmented_items_use_exact_matching(spark, corpus):
    # Synthetic benchmark items and texts.
    chinese = "小明有三个苹果，又买了五个，他现在一共有几个苹果"
    items = [(0, "Who rules Qoxia?", "Queen Zed"), (1, chinese, "八个")]
    items += [(2, "Name two Qoxian rivers", None), (3, "a", None)]
    passages = [
        "WHO rules\nQoxia? Answer: queen Zed.",
        "Who rules Qoxia? Not a soul knows.",
    ]
    passages += [
        f"请看题目{chinese.replace('，', ', ')}请作答",
        "name two qoxian rivers!",
    ]
    texts = [
        embed_passage(seed, passage) for seed, passage in enumerate(passages, start=30)
    ]
    texts += ["rename two Qoxian rivers", "name two", "Qoxian rivers"]
    items_df = create_small_dataframe(
        spark, items, "item_id INT, text STRING, answer STRING"
    )
    leaks = find_leaks(corpus(texts), items_df).select(
        "doc_id", "item_id", "answer_found"
    )
    assert rows(leaks) == [(0, 0, True), (2, 1, False), (3, 2, True)]


def test_detects_item_leaked_into_one_third_of_corpus(corpus, benchmark):
    texts = [
        random_text(doc_id) if doc_id % 3 else embed_passage(30, BENCHMARK_ITEMS[3])
        for doc_id in range(900)
    ]
    leaks = find_leaks(corpus(texts), benchmark)
    assert rows(leaks.select("doc_id")) == [(doc_id,) for doc_id in range(0, 900, 3)]


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    doc_tail = " ".join(EDGE_CASE_TEXTS[6].split()[-30:])
    items = [
        (1, doc_tail),
        (1, doc_tail),
        (2, doc_tail),
        (None, EDGE_CASE_TEXTS[9]),
        (3, None),
        (4, ""),
        (5, "a"),
    ]
    items_df = create_small_dataframe(
        spark, items, "item_id BIGINT, text STRING"
    ).selectExpr("*", "0 AS doc_id")
    columns = ["doc_id", "contaminated", "n_leaks", "item_id"]
    flagged = flag_contaminated(odd_docs, items_df).select(columns)
    expected_leaks = {2: (True, 1, 5), 6: (True, 2, 2), 9: (True, 1, None)}
    assert rows(flagged) == [
        (doc_id, *expected_leaks.get(doc_id, (False, 0, None)))
        for doc_id in sorted(EDGE_CASE_TEXTS)
    ]


def test_empty_corpus_or_benchmark_returns_no_leaks(corpus, benchmark):
    assert rows(flag_contaminated(corpus([]), benchmark)) == []
    assert rows(find_leaks(corpus([BENCHMARK_ITEMS[0]]), benchmark.limit(0))) == []


def test_benchmark_leaks_query_matches_substring_search(spark, medium_site):
    items = [row["text"] for row in read_rows(medium_site, "benchmark")]
    assert rows(
        queries.benchmark_leaks(spark, medium_site).select("doc_id", "contaminated")
    ) == [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(read_texts(medium_site).items())
    ]
