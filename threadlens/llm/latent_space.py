"""Latent semantic analysis of TF-IDF passages via distributed randomised SVD (Halko et al. 2011).

Passages are sliding windows of words with 50% overlap. Words are compared as 64-bit hashes, and
the leading bits of each hash give the term id used for counting.

One scan accumulates the term-by-term Gram matrix over all passages. Its size is independent of the
corpus size, and it is the only input the SVD iterations need.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from threadlens.llm.batches import (
    Batches,
    RaggedArray,
    make_byte_matcher,
    lower_case_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from threadlens.llm.parcels import iter_rows
from threadlens.runtime import cut_lineage

PASSAGE_WORDS = 16

_STRIDE = PASSAGE_WORDS // 2
_TERM_BITS = 18

# Term id used to pad texts shorter than one passage.
_PADDING_TERM = 1 << _TERM_BITS

_OVERSAMPLING = 10
_POWER_ITERATIONS = 2
_STRIPE_ROWS = 128
_PASSAGES_PER_BATCH = 1 << 15
_PASSAGES_PER_TASK = 1 << 23

# Maximum Gram matrix cells a task accumulates per scan. Larger matrices need additional scans.
_CELLS_PER_SCAN = 1 << 25

_STRIPE_SCHEMA = "stripe BIGINT, sums BINARY"

_is_word_byte = make_byte_matcher(
    [*b"0123456789", *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]
)


class Passages(NamedTuple):
    """The source row index, starting word offset and term ids of each passage."""

    rows: np.ndarray
    starts: np.ndarray
    terms: np.ndarray


class TermCounts(NamedTuple):
    """The total passage count and each term's document frequency (passages containing it)."""

    passages: int
    holding: np.ndarray


class LatentSpace(NamedTuple):
    """Term embeddings: term ``t`` adds ``vectors[feature_of[t]]`` to a passage. Row 0 is zero."""

    feature_of: np.ndarray
    vectors: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Embed each row of ``terms``. Halves shared by adjacent passages are summed only once."""
        heads = terms[:, :_STRIDE]
        tails = terms[:, _STRIDE:]
        is_unshared = np.ones(len(terms), bool)
        is_unshared[:-1] = (tails[:-1] != heads[1:]).any(axis=1)
        first, *rest = self.feature_of.take(
            np.concatenate([heads, tails[is_unshared]]).T
        )
        half_sums = self.vectors.take(first, axis=0)
        for features in rest:
            half_sums += self.vectors.take(features, axis=0)
        tail_idx = np.arange(1, len(terms) + 1)
        tail_idx[is_unshared] = np.arange(len(terms), len(half_sums))
        projected = half_sums.take(tail_idx, axis=0)
        projected += half_sums[: len(terms)]
        return projected


def hash_words(column: pa.Array) -> RaggedArray:
    """Tokenise each text into alphanumeric words and return their case-insensitive hashes."""
    content, offsets = lower_case_bytes(column)
    in_word = _is_word_byte(content)
    # These UTF-8 lead bytes start typographic quotes, dashes and spaces, but no common letters.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(content == lead_byte)[:, None] + np.arange(width)] = (
            False
        )
    starts, stops = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T

    # Hash each word in 8-byte blocks, mixing in each block's distance to the end of the word.
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content), "<u8", padded, strides=1)
    block_counts = (stops - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining_bytes = (np.repeat(stops, block_counts) - block_starts).view(np.uint64)
    blocks = (
        uint64_view[block_starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
    ) + remaining_bytes
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        blocks = (blocks ^ blocks >> 33) * np.uint64(factor)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), blocks.cumsum()])
    return RaggedArray(
        np.diff(prefix_sums[lengths_to_offsets(block_counts)]),
        np.searchsorted(starts, offsets),
    )


def split_passages(words: RaggedArray) -> Passages:
    """Split each text that has words into sliding windows, aligning the last one with its end."""
    lengths = words.lengths
    last_starts = np.maximum(lengths - PASSAGE_WORDS, 0)
    counts = np.where(lengths > 0, -(-last_starts // _STRIDE) + 1, 0)
    rows = np.repeat(np.arange(len(lengths)), counts)
    starts = np.minimum(concat_ranges(0, counts) * _STRIDE, last_starts[rows])
    terms = np.append(
        words.values >> 64 - _TERM_BITS, np.zeros(PASSAGE_WORDS, np.uint64)
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        terms.astype(np.int32), PASSAGE_WORDS
    )
    terms = windows[words.offsets[rows] + starts]
    is_short = lengths[rows] < PASSAGE_WORDS
    in_bounds = np.arange(PASSAGE_WORDS) < lengths[rows[is_short], None]
    terms[is_short] = np.where(in_bounds, terms[is_short], _PADDING_TERM)
    return Passages(rows, starts, terms)


def count_terms(texts_df: DataFrame) -> TermCounts:
    """Compute document frequencies over all passages in ``text``. The result has a fixed size."""
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_terms, "term BIGINT, n BIGINT"
    )
    terms, sums = partial_counts_df.groupBy("term").sum("n").toArrow().columns
    doc_freqs = np.zeros(_PADDING_TERM + 1, np.int64)
    doc_freqs[terms.to_numpy()] = sums.to_numpy()
    return TermCounts(int(doc_freqs[_PADDING_TERM]), doc_freqs[:_PADDING_TERM])


def fit_latent_space(
    weighted_df: DataFrame, terms: np.ndarray, counts: TermCounts, rank: int, seed: int
) -> LatentSpace:
    """Fit the top ``rank`` right singular vectors of the passage matrix, restricted to ``terms``.

    The matrix has one L2-normalised TF-IDF row per passage of each ``text``, scaled by its
    ``weight``. Tasks multiply stripes of the materialised Gram matrix by a thin basis, and only the
    summed product, with one row per term, is collected to the driver.
    """
    terms = np.setdiff1d(terms, [_PADDING_TERM])
    terms = terms[np.argsort(-counts.holding[terms], kind="stable")]
    term_to_feature = np.zeros(_PADDING_TERM + 1, np.int32)
    term_to_feature[terms] = np.arange(1, len(terms) + 1)
    idf = np.append(np.log((counts.passages + 2) / (counts.holding + 1)), 0)
    feature_idf = idf[terms, None]
    num_cores = weighted_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * (
        counts.passages // (num_cores * _PASSAGES_PER_TASK) + 1
    )
    gram_df = _sum_gram(weighted_df.coalesce(num_partitions), terms, idf)

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        multiply = partial(_multiply_stripes, (feature_idf * basis).astype(np.float32))
        stripes = sorted(
            _sum_by_stripe(gram_df.mapInArrow(multiply, _STRIPE_SCHEMA)).collect()
        )
        product = np.concatenate([[], *(_decompress_sums(row.sums) for row in stripes)])
        return feature_idf * product[: basis.size].reshape(basis.shape)

    basis = np.random.default_rng(seed).standard_normal(
        (len(terms), rank + _OVERSAMPLING)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    rotation = np.linalg.eigh(basis.T @ multiply_by_gram(basis)).eigenvectors[:, ::-1]
    vectors = np.pad(feature_idf * basis @ rotation[:, :rank], ((1, 0), (0, 0)))
    return LatentSpace(term_to_feature, vectors.astype(np.float32))


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, with its passage count under the padding term."""
    doc_freqs = np.zeros(_PADDING_TERM + 1, np.int64)
    num_passages = 0
    for batch in slice_batches(batches):
        terms = np.sort(split_passages(hash_words(batch["text"])).terms, axis=1)
        doc_freqs += np.bincount(
            terms[np.diff(terms, prepend=-1) > 0], minlength=len(doc_freqs)
        )
        num_passages += len(terms)
    doc_freqs[_PADDING_TERM] = num_passages
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
    )


def _sum_gram(weighted_df: DataFrame, terms: np.ndarray, idf: np.ndarray) -> DataFrame:
    """Compute the Gram matrix's lower triangle, with the diagonal halved and before IDF scaling.

    Each stripe (block of rows) is keyed by its first row index and is as wide as its last row.
    """
    scans, remaining_cells = [[]], _CELLS_PER_SCAN
    for stripe in range(0, max(len(terms), 1), _STRIPE_ROWS):
        num_cells = _STRIPE_ROWS * (stripe + _STRIPE_ROWS)
        if num_cells > remaining_cells and scans[-1]:
            scans, remaining_cells = [*scans, []], _CELLS_PER_SCAN
        scans[-1].append(stripe)
        remaining_cells -= num_cells
    scan_dfs = (
        weighted_df.mapInArrow(partial(_sum_pairs, terms, idf, stripes), _STRIPE_SCHEMA)
        for stripes in scans
    )
    return cut_lineage(_sum_by_stripe(reduce(DataFrame.union, scan_dfs)))


def _sum_pairs(
    terms: np.ndarray, idf: np.ndarray, stripes: list[int], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial Gram matrix sums for the given contiguous ``stripes``."""
    ordered_terms = np.concatenate([terms, np.delete(np.arange(len(idf)), terms)])
    term_to_index = np.argsort(ordered_terms).astype(np.int32)
    squared_idf = (idf[ordered_terms] ** 2).astype(np.float32)
    offsets = lengths_to_offsets(np.repeat(stripes, _STRIPE_ROWS) + _STRIPE_ROWS)

    # Rows outside these stripes all map to one scratch row at the end of the buffer.
    row_starts = np.full(len(terms) + _STRIPE_ROWS, offsets[-1])
    row_starts[stripes[0] : stripes[-1] + _STRIPE_ROWS] = offsets[:-1]
    cells = np.zeros(offsets[-1] + len(terms), np.float32)
    hot_stripe, *other_stripes, _ = np.split(cells, offsets[_STRIPE_ROWS::_STRIPE_ROWS])
    hot_stripe_totals = np.zeros(len(hot_stripe))
    for batch in slice_batches(batches):
        passages = split_passages(hash_words(batch["text"]))
        weights = batch["weight"].to_numpy()[passages.rows]
        for start in range(0, len(weights), _PASSAGES_PER_BATCH):
            chunk = slice(start, start + _PASSAGES_PER_BATCH)
            indices = np.sort(
                term_to_index.take(passages.terms[chunk]), axis=1
            ).T.copy()
            scale = (weights[chunk] ** 2 / _squared_norms(indices, squared_idf)).astype(
                np.float32
            )
            _add_pairs(cells, row_starts, indices, scale, len(terms))
            # Accumulate the most frequent terms in float64; float32 would lose precision.
            hot_stripe_totals += hot_stripe
            hot_stripe[:] = 0
    for stripe, sums in zip(stripes, [hot_stripe_totals, *other_stripes]):
        yield pa.record_batch({"stripe": [stripe], "sums": [_compress_sums(sums)]})


def _squared_norms(indices: np.ndarray, squared_idf: np.ndarray) -> np.ndarray:
    """Return the squared TF-IDF norm of each passage, given as a sorted column of term indices.

    Term frequencies are squared by summing the odd numbers 1, 3, 5, ... over a term's occurrences.
    """
    squared_norms = squared_idf.take(indices[0])
    odd_factor = np.ones(indices.shape[1], np.uint8)
    for prev_row, row in zip(indices, indices[1:]):
        odd_factor = (odd_factor + 1) * (row == prev_row) + 1
        squared_norms += odd_factor * squared_idf.take(row)
    return squared_norms


def _add_pairs(
    cells: np.ndarray,
    row_starts: np.ndarray,
    indices: np.ndarray,
    scale: np.ndarray,
    size: int,
) -> None:
    """Add each sorted column's ``scale`` to the cell of each pair of its indices below ``size``."""
    out_of_vocab = indices >= size
    densest_first = np.argsort(out_of_vocab.sum(axis=0, dtype=np.uint8), kind="stable")
    indices = indices.take(densest_first, axis=1).astype(np.intp)
    scale = scale[densest_first]
    for slot, count in enumerate(np.count_nonzero(~row) for row in out_of_vocab):
        starts = row_starts.take(indices[slot, :count])
        np.add.at(cells, starts + indices[slot, :count], scale[:count] / 2)
        for col_indices in indices[:slot, :count]:
            np.add.at(cells, starts + col_indices, scale[:count])


def _multiply_stripes(basis: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    basis = np.pad(basis, ((0, _STRIPE_ROWS), (0, 0)))
    product = np.zeros_like(basis)
    for row in iter_rows(batches):
        start, stop = row["stripe"], row["stripe"] + _STRIPE_ROWS
        cells = _decompress_sums(row["sums"]).reshape(_STRIPE_ROWS, stop)
        product[start:stop] += cells @ basis[:stop]
        product[:stop] += cells.T @ basis[start:stop]
    starts = range(0, len(product), _STRIPE_ROWS)
    stripes = [
        _compress_sums(product[start : start + _STRIPE_ROWS]) for start in starts
    ]
    yield pa.record_batch({"stripe": list(starts), "sums": stripes})


def _sum_by_stripe(partial_sums_df: DataFrame) -> DataFrame:
    return partial_sums_df.groupBy("stripe").applyInArrow(
        _sum_stripe_group, _STRIPE_SCHEMA
    )


def _sum_stripe_group(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1)
    for row in iter_rows(parts):
        total = total + _decompress_sums(row["sums"])
    yield pa.record_batch({"stripe": [row["stripe"]], "sums": [_compress_sums(total)]})


def _compress_sums(sums: np.ndarray) -> bytes:
    return zstandard.compress(sums.astype(np.float32).tobytes(), 1)


def _decompress_sums(sums: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(sums), np.float32)
