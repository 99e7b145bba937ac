"""Find documents that contain benchmark items, verbatim or paraphrased.

Every corpus passage is compared with every benchmark passage in a latent semantic space. Where
cosine similarity is high, the surrounding text is verified against the whole item using the
word-level longest common subsequence (LCS) and the presence of the item's answer. It is also
compared with the corresponding window of the item to detect partial copies of long items.
Items too short for semantic search are matched exactly in the same scan.

The benchmark is processed in blocks of bounded size. Each block has its own latent space and is
shipped in the task closure, so corpus text is not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from threadlens.config import DEFAULT_SEED
from threadlens.llm.batches import Batches, RaggedArray, slice_batches
from threadlens.llm.corpus import optional_column_sql, text_or_empty, texts
from threadlens.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    TermCounts,
    count_terms,
    split_passages,
    fit_latent_space,
    hash_words,
)
from threadlens.runtime import cut_lineage

_LEAK_SCHEMA = "doc_id BIGINT, item_id BIGINT, common_share DOUBLE, answer_found BOOLEAN, cosine DOUBLE"

_SUFFIX_WORDS = 3
_PASSAGES_PER_PROJECTION = 1024
_PASSAGES_PER_PRODUCT = 128

_UNSPACED_LETTER = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_PREFIX_WORDS = 8

# An item below both thresholds (answer included), such as "a", would match ordinary prose.
_MIN_DISTINCTIVE_WORDS = 3
_MIN_DISTINCTIVE_BYTES = 12


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    The latent space has ``rank`` dimensions. It is fitted on a benchmark block of ``block_bytes``
    and on all corpus passages, with the two sources weighted equally. Its vocabulary is the block's
    terms plus the ``common_terms`` most frequent corpus terms. IDF also covers all documents.

    A candidate needs a cosine similarity of at least ``min_cosine`` with an item's passage, and its
    projection onto that passage's vector must be at least ``min_reach`` times the vector's norm.
    This excludes matches on a single shared word. A candidate is a leak if ``verbatim_share`` of the
    item's words occur in order, or if ``reworded_share`` do and the answer is present. It is also a
    leak if ``copied_words`` words around the passage occur in order, regardless of item length.
    Items with fewer than ``min_item_words`` words must match exactly; see ``ShortItemMatcher``.
    """

    rank: int = 128
    block_bytes: int = 1 << 18
    common_terms: int = 4096
    min_cosine: float = 0.6
    min_reach: float = 0.45
    verbatim_share: float = 0.7
    reworded_share: float = 0.5
    min_item_words: int = 8
    seed: int = DEFAULT_SEED
    copied_words: int = 30


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, leak count and evidence for its strongest match.

    Ties are broken by the highest ``item_id``. Null and empty texts are never flagged. See
    ``corpus`` for the handling of null and duplicate ids, extra columns and empty tables.
    """
    rows = texts(docs)
    leak_summary = (
        _search_blocks(rows, benchmark, search)
        .groupBy("doc_id")
        .agg(
            expr("count(*) AS leaks"),
            expr(
                "max(struct(common_share, answer_found, item_id, cosine)) AS clearest"
            ),
        )
    )
    return rows.join(leak_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, 0) AS n_leaks",
        "clearest.*",
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with the match evidence.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. If the answer
    is missing, the last words of the text are used instead. Items are deduplicated, null texts
    are ignored, and an empty benchmark produces no rows.
    """
    return _search_blocks(texts(docs), benchmark, search)


class BenchmarkItem:
    """The word hashes of a benchmark item and its answer, indexed for matching against documents."""

    def __init__(self, words: np.ndarray, answer: np.ndarray) -> None:
        self._size = len(words)
        self._answer = answer if len(answer) else words[-_SUFFIX_WORDS:]
        self._places: dict[int, int] = defaultdict(int)
        for position, word in enumerate(words.tolist()):
            self._places[word] |= 1 << position

    def surroundings(
        self, words: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the search windows for an item beginning near ``start`` and for its answer."""
        margin = (self._size + PASSAGE_WORDS) // 2
        window_start = max(start - margin, 0)
        window_stop = start + self._size + margin
        return (
            words[window_start:window_stop],
            words[window_start : window_stop + len(self._answer)],
        )

    def may_be_in(
        self, words: np.ndarray, start: int, search: LeakSearchConfig
    ) -> bool:
        """Return whether the unordered word overlap near ``start`` could meet any leak threshold."""
        size = max(self._size, PASSAGE_WORDS)
        margin = max(
            (size + PASSAGE_WORDS) // 2, search.copied_words - PASSAGE_WORDS // 2
        )
        window = words[max(start - margin, 0) : start + size + margin].tolist()
        overlap = sum(map(self._places.get, self._places.keys() & window)).bit_count()
        min_share = min(search.reworded_share, search.verbatim_share)
        return overlap / self._size >= min_share or overlap >= search.copied_words

    def common_share(self, words: np.ndarray) -> float:
        """Return the LCS length as a fraction of the item's length."""
        return self._common_length(words, 0, self._size) / self._size

    def is_quoted_in(
        self, words: np.ndarray, start: int, item_offset: int, length: int
    ) -> bool:
        """Return whether at least ``length`` words match in order around the text and item passages."""
        margin = max(length - PASSAGE_WORDS // 2, 0)
        lo = max(item_offset - margin, 0)
        hi = min(item_offset + PASSAGE_WORDS + margin, self._size)
        window = words[max(start - margin, 0) : start + PASSAGE_WORDS + margin]
        return (
            self._size >= length
            and self._common_length(window, int(lo), int(hi)) >= length
        )

    def _common_length(self, words: np.ndarray, start: int, stop: int) -> int:
        """Compute the LCS length against the item's ``[start:stop]`` slice with a bit-parallel scan."""
        unmatched = range_mask = (1 << stop) - (1 << start)
        for position_mask in filter(None, map(self._places.get, words.tolist())):
            matches = unmatched & position_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & range_mask
        return stop - start - unmatched.bit_count()

    def is_answered_in(self, words: np.ndarray) -> bool:
        """Return whether the answer occurs as a contiguous sequence in ``words``."""
        return self._answer.tobytes() in words.tobytes()


class ShortItemMatcher:
    """Match short items exactly, ignoring case, whitespace and punctuation.

    In scripts without spaces, each character counts as a word. An item that still has fewer than
    ``min_words`` words also requires its answer nearby, if it has one. An item totalling one or two
    short words, including its answer, matches only a document that contains nothing else.
    """

    def __init__(self, block: pa.Table, min_words: int) -> None:
        questions, answers = (
            block[name].combine_chunks() for name in ("text", "answer")
        )
        self._ids = block["item_id"].combine_chunks()
        self._questions = _hash_segmented(questions)
        self._answers = _hash_segmented(answers)
        self._min_words = min_words
        self._sizes = self._questions.lengths + self._answers.lengths
        n_bytes = sum(
            pc.binary_length(column).to_numpy() for column in (questions, answers)
        )
        self._telling = (self._sizes >= _MIN_DISTINCTIVE_WORDS) | (
            n_bytes >= _MIN_DISTINCTIVE_BYTES
        )
        self._by_opening: list[dict[int, list[int]]] = []
        prefix_lengths = np.minimum(self._questions.lengths, _PREFIX_WORDS)
        for n, ngram_hashes in enumerate(_hash_ngrams(self._questions.values), start=1):
            self._by_opening.append(defaultdict(list))
            for item_idx in np.flatnonzero(prefix_lengths == n):
                self._by_opening[-1][
                    int(ngram_hashes[self._questions.offsets[item_idx]])
                ].append(item_idx)

    def leaks_in(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Find exact-match leaks in a batch of documents. Their ``cosine`` is null."""
        words = _hash_segmented(batch["text"])
        leaks: dict[tuple[int, int], tuple] = {}
        for row_idx, start, item_idx in self._matches(words):
            doc_words = words.row(row_idx)
            question = self._questions.row(item_idx)
            if self._telling[item_idx] or len(doc_words) == self._sizes[item_idx]:
                item = BenchmarkItem(question, self._answers.row(item_idx))
                if item.is_answered_in(item.surroundings(doc_words, start)[1]):
                    leaks[row_idx, item_idx] = (1.0, True, None)
                elif len(question) >= self._min_words:
                    leaks.setdefault((row_idx, item_idx), (1.0, False, None))
        return _build_leak_batches(leaks, batch["doc_id"], self._ids)

    def _matches(self, words: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, word offset and item index of each exact match."""
        for items_by_prefix, ngram_hashes in zip(
            self._by_opening, _hash_ngrams(words.values)
        ):
            positions = np.flatnonzero(
                np.isin(ngram_hashes, np.fromiter(items_by_prefix, np.uint64))
            )
            for position, row_idx in zip(
                positions, words.offsets.searchsorted(positions, "right") - 1
            ):
                start = position - words.offsets[row_idx]
                for item_idx in items_by_prefix[int(ngram_hashes[position])]:
                    question = self._questions.row(item_idx)
                    if np.array_equal(
                        words.row(row_idx)[start : start + len(question)], question
                    ):
                        yield row_idx, start, item_idx


def _hash_segmented(column: pa.Array) -> RaggedArray:
    cleaned = pc.replace_substring_regex(column, _NON_ASCII_PUNCTUATION, " ")
    return hash_words(pc.replace_substring_regex(cleaned, _UNSPACED_LETTER, r" \1 "))


def _hash_ngrams(words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every start position, for each n from 1 to ``_PREFIX_WORDS``."""
    ngram_hashes = words
    for n in range(1, _PREFIX_WORDS + 1):
        yield ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[n:]


def _search_blocks(
    rows: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    counts = count_terms(rows)
    leaks = []
    for block in _benchmark_blocks(benchmark, search):
        is_long = (
            hash_words(block["text"].combine_chunks()).lengths >= search.min_item_words
        )
        long_items = block.filter(is_long)
        short_items = block.filter(~is_long)
        scan = partial(
            _scan_texts,
            long_items,
            short_items,
            _fit_space(long_items, rows, counts, search),
            search,
        )
        leaks.append(cut_lineage(rows.mapInArrow(scan, _LEAK_SCHEMA)))
    return reduce(DataFrame.union, leaks)


def _benchmark_blocks(
    benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[pa.Table]:
    """Yield the deduplicated items, hash-partitioned into one or more blocks."""
    items = benchmark.withColumn(
        "answer", expr(optional_column_sql(benchmark, "answer"))
    ).select(
        col("item_id").cast("long"),
        *(text_or_empty(name).alias(name) for name in ("text", "answer")),
    )
    total_bytes = items.selectExpr("sum(octet_length(text || answer))").first()[0] or 1
    n_blocks = math.ceil(total_bytes / search.block_bytes)
    for block_idx in range(n_blocks):
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_idx}"
        )
        yield block_items.distinct().toArrow()


def _fit_space(
    block: pa.Table, rows: DataFrame, counts: TermCounts, search: LeakSearchConfig
) -> LatentSpace:
    terms = split_passages(hash_words(block["text"].combine_chunks())).terms
    corpus_weight = min(1.0, math.sqrt(len(terms) / max(counts.passages, 1)))
    weighted_texts = (
        rows.sparkSession.createDataFrame(block.select(["text"]), "text STRING")
        .coalesce(1)
        .withColumn("weight", lit(1.0))
        .union(rows.select("text", lit(corpus_weight)))
    )
    top_terms = np.argsort(-counts.holding, kind="stable")[: search.common_terms]
    return fit_latent_space(
        weighted_texts, np.union1d(terms, top_terms), counts, search.rank, search.seed
    )


def _scan_texts(
    block: pa.Table,
    short: pa.Table,
    space: LatentSpace,
    search: LeakSearchConfig,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    item_ids = block["item_id"].combine_chunks()
    questions, answers = (
        hash_words(block[name].combine_chunks()) for name in ("text", "answer")
    )
    items = [
        BenchmarkItem(questions.row(item_idx), answers.row(item_idx))
        for item_idx in range(len(block))
    ]
    item_passages = split_passages(questions)
    targets = space.project(item_passages.terms)
    exact_matcher = (
        ShortItemMatcher(short, search.min_item_words) if len(short) else None
    )
    for batch in slice_batches(batches):
        words = hash_words(batch["text"])
        passages = split_passages(words)
        leaks: dict[tuple[int, int], tuple] = defaultdict(tuple)
        for passage_idx, target_idx, cosine in _find_candidates(
            space, passages.terms, targets, search
        ):
            row_idx, item_idx = (
                passages.rows[passage_idx],
                item_passages.rows[target_idx],
            )
            item = items[item_idx]
            doc_words = words.row(row_idx)
            start = passages.starts[passage_idx]
            item_offset = item_passages.starts[target_idx]
            if not item.may_be_in(doc_words, start - item_offset, search):
                continue
            item_window, answer_window = item.surroundings(
                doc_words, start - item_offset
            )
            share = item.common_share(item_window)
            answer_found = item.is_answered_in(answer_window)
            min_share = search.reworded_share if answer_found else search.verbatim_share
            if share >= min_share or item.is_quoted_in(
                doc_words, start, item_offset, search.copied_words
            ):
                leaks[row_idx, item_idx] = max(
                    leaks[row_idx, item_idx], (share, answer_found, cosine)
                )
        yield from _build_leak_batches(leaks, batch["doc_id"], item_ids)
        if exact_matcher:
            yield from exact_matcher.leaks_in(batch)


def _build_leak_batches(
    leaks: dict, doc_ids: pa.Array, item_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    if leaks:
        row_indices, item_indices = map(list, zip(*leaks))
        evidence = map(
            pa.array, zip(*leaks.values()), (pa.float64(), pa.bool_(), pa.float64())
        )
        yield pa.record_batch(
            [doc_ids.take(row_indices), item_ids.take(item_indices), *evidence],
            ["doc_id", "item_id", "common_share", "answer_found", "cosine"],
        )


def _find_candidates(
    space: LatentSpace, terms: np.ndarray, targets: np.ndarray, search: LeakSearchConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield the passage index, target index and cosine of each pair meeting the similarity thresholds.

    A vector's projection onto a target cannot exceed its own norm. Sorting both sides by norm
    therefore prunes most pairs before computing dot products, with no false negatives.
    """
    target_norms = np.maximum(
        np.linalg.norm(targets, axis=1), np.finfo(np.float32).tiny
    )
    order = np.argsort(target_norms)
    unit_targets = (targets / target_norms[:, None])[order]
    thresholds = search.min_reach * target_norms[order]
    for start in range(0, len(terms), _PASSAGES_PER_PROJECTION):
        vectors = space.project(terms[start : start + _PASSAGES_PER_PROJECTION])
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        n_chunks = math.ceil(len(vectors) / _PASSAGES_PER_PRODUCT)
        for chunk in np.array_split(np.argsort(norms), n_chunks):
            n_eligible = thresholds.searchsorted(norms[chunk[-1]], "right")
            projections = vectors[chunk] @ unit_targets[:n_eligible].T
            rows, cols = np.divmod(
                np.flatnonzero(projections >= thresholds[:n_eligible]), n_eligible
            )
            cosines = np.minimum(projections[rows, cols] / norms[chunk[rows]], 1)
            is_match = cosines >= search.min_cosine
            yield from zip(
                start + chunk[rows[is_match]],
                order[cols[is_match]],
                cosines[is_match].tolist(),
            )
