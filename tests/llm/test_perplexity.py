"""Tests that the sharded model matches an in-memory Kneser-Ney reference and filters low-quality text."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from itertools import batched
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, read_rows
from threadlens import SettingsError
from threadlens.llm import kneser_ney, parcels, perplexity, queries
from threadlens.llm.perplexity import (
    filter_by_perplexity,
    score_documents,
    train_language_model,
    select_trusted_documents,
)
from threadlens.runtime import create_small_dataframe, staged, materialise_to_parquet

TRUSTED_TEXTS = [
    " ".join(
        [
            random_text(seed, 40),
            random_text(seed % 40, 9),
            random_text(seed // 3, 6),
            random_text(seed // 2, 7),
        ]
    )
    for seed in range(160)
]


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        word_counts = Counter(word for text in texts for word in text.encode().split())
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.unknown = Counter(
            self.token(word) for word in word_counts if word not in self.known
        )
        self.tokens = [*range(16), *self.known]
        ngram_counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(ngram_counts.values()))
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    @staticmethod
    def estimate(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def token(self, word):
        return word if word in self.known else min(len(word), 15)

    def ngrams(self, text):
        tokens = [0] * (self.order - 1) + [
            *map(self.token, (text or "").encode().split()),
            0,
        ]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.tokens)
        lower_order_prob = self.probability(ngram[1:])
        next_token_counts = self.followers.get(ngram[:-1])
        if not next_token_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_token_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(token_count, 3)] for token_count in next_token_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_token_counts.values())

    def perplexity(self, text):
        probabilities = [
            self.probability(ngram) / (self.unknown[ngram[-1]] + 1)
            for ngram in self.ngrams(text)
        ]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


@pytest.fixture(scope="module")
def model(spark):
    trusted_df = create_small_dataframe(
        spark, enumerate(TRUSTED_TEXTS), "doc_id BIGINT, text STRING"
    )
    return train_language_model(trusted_df, shards=3)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order=3)
    for context in [(0, 0), reference.ngrams(TRUSTED_TEXTS[0])[45][:2], (15, 15)]:
        assert sum(
            reference.probability((*context, token)) for token in reference.tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "shards"), [(2, 1), (3, 5), (4, 3)])
def test_sharded_model_matches_reference_perplexity(corpus, order, shards):
    unseen_texts = [random_text(-seed) for seed in range(1, 9)]
    texts = [*TRUSTED_TEXTS[:5], *unseen_texts, random_text(1, lang="de"), " th\t", ""]
    trained_model = train_language_model(corpus(TRUSTED_TEXTS), order, shards)
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order)
    assert rows(score_documents(corpus(texts), trained_model)) == [
        (doc_id, len(text.split()), pytest.approx(reference.perplexity(text), rel=1e-3))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_skewed_word_is_split_across_shards_without_changing_scores(corpus, order):
    def insert_frequent_word(text):
        return " the ".join(map(" ".join, batched(text.split(), 2)))

    trusted_texts = [insert_frequent_word(text) for text in TRUSTED_TEXTS]
    texts = [
        *trusted_texts[:3],
        *(insert_frequent_word(random_text(-seed)) for seed in range(1, 6)),
        "the the",
    ]
    trained_model = train_language_model(
        corpus(trusted_texts), order, shards=1, shard_ngrams=2000
    )
    reference = ReferenceKneserNey(trusted_texts, order)
    assert rows(score_documents(corpus(texts), trained_model)) == [
        (doc_id, len(text.split()), pytest.approx(reference.perplexity(text), rel=1e-3))
        for doc_id, text in enumerate(texts)
    ]
    usage_counts = [row.uses for row in trained_model.counts.select("uses").collect()]
    assert sum(usage_counts) == sum(len(text.split()) + 1 for text in trusted_texts)
    assert order == 2 or max(usage_counts) < 2500


@pytest.mark.parametrize(
    "settings", [{}, {"common_words": 1000}], ids=["sent", "joined"]
)
def test_large_vocabulary_keeps_separate_counts_per_word(corpus, settings):
    # Synthetic vocabulary that includes one very long word.
    words = [*(f"w{index:05}" for index in range(70_000)), "z" * 80]
    trusted_texts = [
        " ".join(chunk) for size in (50, 70) for chunk in batched(words, size)
    ]
    texts = [
        " ".join(chunk)
        for chunk in (words[:6], words[-7:-1], words[:-7:-1], ["x69999"] * 6)
    ]
    trained_model = train_language_model(corpus(trusted_texts), shards=3, **settings)
    reference = ReferenceKneserNey(trusted_texts, order=3)
    assert rows(score_documents(corpus(texts), trained_model)) == [
        (doc_id, 6, pytest.approx(reference.perplexity(text), rel=1e-3))
        for doc_id, text in enumerate(texts)
    ]


def test_joined_and_broadcast_vocabularies_give_same_scores(corpus, odd_docs, model):
    join_model = train_language_model(corpus(TRUSTED_TEXTS), shards=9, common_words=5)
    seen_df = corpus(dict(enumerate(TRUSTED_TEXTS[:20], start=100)))
    docs_df = odd_docs.select("doc_id", "text").union(seen_df).union(corpus({99: ""}))
    assert rows(score_documents(docs_df, join_model)) == rows(
        score_documents(docs_df, model)
    )


def test_ngrams_with_large_ids_are_counted_and_packed_losslessly():
    ngrams = np.random.default_rng(0).choice(
        [0, 254, 255, 256, 65_535, 2**32, 2**40], (3000, 4)
    )
    keys, counts = kneser_ney.aggregate_ngrams(ngrams)
    assert list(zip(map(tuple, keys), counts)) == sorted(
        Counter(map(tuple, ngrams)).items()
    )
    assert np.array_equal(
        parcels.unpack_small(parcels.pack_small(ngrams[:, 0])), ngrams[:, 0]
    )


def test_scores_are_partition_independent(corpus, model):
    docs_df = corpus([random_text(-seed) for seed in range(40)])
    single_partition_df, multi_partition_df = (
        score_documents(docs_df.repartition(count), model) for count in (1, 7)
    )
    assert rows(single_partition_df) == rows(multi_partition_df)


def file_sizes(directories, prefix=""):
    """Return the size of each file under ``directories`` whose name starts with ``prefix``."""
    sizes = {}
    for parent, _, names in (
        entry for directory in directories for entry in Path(directory).walk()
    ):
        for file in (parent / name for name in names if name.startswith(prefix)):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def measure_peak_shuffle_disk_bytes(spark, action):
    """Run ``action`` and return its result and the peak disk usage of its shuffle files in bytes."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_manager.localDirsString())
    initial_sizes = file_sizes(local_dirs, "shuffle_")
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.02).not_done:
            sizes = file_sizes(local_dirs, "shuffle_")
            peak_bytes = max(
                peak_bytes,
                sum(sizes[file] for file in sizes.keys() - initial_sizes.keys()),
            )
    return future.result(), peak_bytes


def test_multi_pass_scoring_limits_shuffle_disk_usage_without_changing_scores(
    spark, corpus, model, monkeypatch
):
    texts = [random_text(-seed, 600) for seed in range(1000)]
    docs_df = corpus(texts)
    expected = rows(score_documents(docs_df, model))
    monkeypatch.setattr(perplexity, "_PASS_BYTES", 1000, raising=False)
    actual, peak_bytes = measure_peak_shuffle_disk_bytes(
        spark, lambda: rows(score_documents(docs_df, model))
    )
    assert actual == expected and len(expected) == len(texts)
    assert 0 < peak_bytes < 0.25 * sum(map(len, texts))


def test_multi_pass_vocabulary_join_cleans_up_intermediate_files(
    corpus, odd_docs, model, output, monkeypatch
):
    expected = rows(score_documents(odd_docs, model))
    join_model = train_language_model(corpus(TRUSTED_TEXTS), shards=3, common_words=5)
    monkeypatch.setattr("threadlens.runtime.shared_folder", lambda spark: output)
    monkeypatch.setattr(perplexity, "_PASS_BYTES", 1000, raising=False)
    scores_df = score_documents(odd_docs, join_model)
    assert rows(scores_df) == expected
    remaining_files = set(file_sizes([output], "part-"))
    assert remaining_files == {
        Path(urlparse(file).path) for file in scores_df.inputFiles()
    }


def test_staged_table_is_deleted_on_error_without_affecting_other_tables(spark):
    source_df = materialise_to_parquet(spark.range(2))
    with pytest.raises(KeyError), staged(source_df) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert rows(staged_df) == [(0,), (1,)] and staging_dir.exists()
        raise KeyError
    assert not staging_dir.exists() and rows(source_df) == [(0,), (1,)]


def test_quantile_threshold_is_per_language_and_keeps_ties(spark, model):
    docs = [
        (f"{n} {random_text(n, 5 + n, lang)}", lang)
        for lang in ("en", "de")
        for n in range(20)
    ]
    docs += [(random_text("same"), None)] * 10
    records = [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    docs_df = create_small_dataframe(
        spark, records, "doc_id INT, text STRING, lang STRING"
    )
    results = filter_by_perplexity(docs_df, model, quantile=0.75).collect()
    assert Counter(row.lang for row in results if row.kept) == {
        "en": 15,
        "de": 15,
        None: 10,
    }
    assert all(row.kept == (row.perplexity <= row.threshold) for row in results)


def test_filter_handles_edge_case_documents(odd_docs, model):
    result_df = filter_by_perplexity(odd_docs, model, quantile=1)
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    assert {doc_id: row.n_words for doc_id, row in results_by_id.items()} == {
        doc_id: len((text or "").encode().split())
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {doc_id for doc_id, row in results_by_id.items() if not row.kept} == {
        -7,
        0,
        1,
    }
    assert all(
        (row.perplexity is not None) == row.kept for row in results_by_id.values()
    )


def test_handles_empty_inputs_and_rejects_invalid_order(corpus, model):
    empty_model = train_language_model(corpus([]), shards=2)
    assert rows(score_documents(corpus(["a b"]), empty_model)) == [
        (0, 2, pytest.approx(16, rel=1e-3))
    ]
    assert rows(filter_by_perplexity(corpus([]), model)) == []
    with pytest.raises(SettingsError):
        train_language_model(corpus([]), order=5)


def test_selects_only_high_quality_non_toxic_documents_up_to_limit(spark, corpus):
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels_df = create_small_dataframe(
        spark, label_rows, "doc_id BIGINT, quality INT, toxic INT"
    )
    docs_df = corpus(["a"] * 6)
    assert rows(select_trusted_documents(docs_df, labels_df)) == [(0, "a"), (1, "a")]
    assert select_trusted_documents(docs_df, labels_df, limit=1).count() == 1


def test_document_quality_query_rejects_most_low_quality_documents(spark, medium_site):
    kept_by_id = dict(
        rows(queries.document_quality(spark, medium_site).select("doc_id", "kept"))
    )
    labels = read_rows(medium_site, "labels")
    low_quality_kept = [
        kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 0
    ]
    held_out_kept = [
        kept_by_id[row["doc_id"]]
        for row in labels
        if row["quality"] == 1 and row["toxic"] == 1
    ]
    assert len(kept_by_id) == len(read_rows(medium_site, "documents"))
    assert sum(low_quality_kept) < 0.4 * len(low_quality_kept) and sum(
        held_out_kept
    ) > 0.95 * len(held_out_kept)
