"""Per-shard computations for interpolated modified Kneser-Ney smoothing (Chen, Goodman 1998).

An n-gram is a row of word ids, with the predicted word last. N-grams are sharded by their last
context word. Dropping an n-gram's first word preserves that shard key, so each shard can compute
its lower-order counts and context totals locally. Only the unigrams, the discounts and the bigrams
of a word that spans several shards need aggregating across shards.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np

MAX_ORDER = 4

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


class NgramCounts(NamedTuple):
    """Sorted distinct n-grams of one ``order`` and their counts."""

    order: int
    keys: np.ndarray
    counts: np.ndarray


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    base = int(ngrams.max(initial=0)) + 1
    codes = np.zeros(len(ngrams), np.int64)
    for word_ids in ngrams.T:
        # Replace codes with their dense ranks to avoid int64 overflow while preserving sort order.
        if (int(codes.max(initial=0)) + 1) * base >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = _extend_codes(codes, word_ids, base)
    codes, inverse = np.unique(codes, return_inverse=True)
    unique_indices = np.empty(len(codes), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams[unique_indices], inverse


def aggregate_ngrams(
    ngrams: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, or summed ``weights`` if given."""
    keys, inverse = distinct(ngrams)
    return keys, np.bincount(inverse, weights).astype(np.int64)


def counts_by_order(highest_order_counts: NgramCounts) -> Iterator[NgramCounts]:
    """Yield the given counts, then the continuation counts for each lower order."""
    yield highest_order_counts
    keys = highest_order_counts.keys
    for order in range(highest_order_counts.order - 1, 0, -1):
        keys, counts = aggregate_ngrams(keys[:, 1:])
        yield NgramCounts(order, keys, counts)


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = counts_of_counts[1:5].astype(float)
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        discounts = np.array(
            [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        )
        if (discounts[1:] > 0).all():
            return discounts
    return np.array(_FALLBACK_DISCOUNTS)


def count_histogram(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of ``counts`` with bins 0, 1, 2, 3, 4 and 5+."""
    return np.bincount(np.minimum(counts, 5), minlength=6)


def unigram_probabilities(
    counts: np.ndarray, counts_of_counts: np.ndarray, total: int
) -> np.ndarray:
    """Interpolate discounted unigram continuation counts with a uniform distribution.

    ``counts_of_counts`` and ``total`` cover the whole vocabulary, not just the words in ``counts``.
    """
    if not total:
        return np.full(len(counts), 1 / counts_of_counts.sum())
    discounts = estimate_discounts(counts_of_counts)
    mean_discount = np.average(
        discounts[np.minimum(np.arange(6), 3)], weights=counts_of_counts
    )
    return (counts - discounts[np.minimum(counts, 3)] + mean_discount) / total


class NgramShard:
    """Probability lookup for seen and unseen n-grams whose last context word is in one shard.

    Word ids must be less than ``base``. A context is encoded as its first word and the index of its
    suffix among the shorter contexts. An n-gram is encoded as its last word and its context index.
    """

    def __init__(
        self, levels: Iterable[NgramCounts], discounts: np.ndarray, base: int
    ) -> None:
        self._base = base
        self._levels = []
        for order, keys, counts in _merge_by_order(levels):
            if order == 1 or not len(keys):
                continue
            context_idx = np.zeros(len(keys), np.int64)
            for lower_order, _, _, contexts, _ in self._levels:
                context_idx = _lookup_codes(
                    contexts, _extend_codes(context_idx, keys[:, -lower_order], base)
                )
            contexts, context_idx = np.unique(
                _extend_codes(context_idx, keys[:, 0], base), return_inverse=True
            )
            ngram_discounts = discounts[order][np.minimum(counts, 3)]
            totals = np.bincount(context_idx, counts)
            codes = _extend_codes(context_idx, keys[:, -1], base)
            sort_idx = np.argsort(codes)
            # Append defaults for index -1, the sentinel for unseen n-grams and contexts.
            discounted_probs = np.append(
                ((counts - ngram_discounts) / totals[context_idx])[sort_idx], 0.0
            )
            backoff_weights = np.append(
                np.bincount(context_idx, ngram_discounts) / totals, 1.0
            )
            self._levels.append(
                (order, codes[sort_idx], discounted_probs, contexts, backoff_weights)
            )

    def probabilities(
        self, ngrams: np.ndarray, unigram_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(last word | context) for each n-gram, given that word's unigram probability."""
        probs = unigram_probs
        context_idx = np.zeros(len(ngrams), np.int64)
        for order, codes, discounted_probs, contexts, backoff_weights in self._levels:
            context_idx = _lookup_codes(
                contexts, _extend_codes(context_idx, ngrams[:, -order], self._base)
            )
            ngram_idx = _lookup_codes(
                codes, _extend_codes(context_idx, ngrams[:, -1], self._base)
            )
            probs = probs * backoff_weights[context_idx] + discounted_probs[ngram_idx]
        return probs


def _merge_by_order(
    parts: Iterable[NgramCounts],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield one merged table per order, lowest first. ``parts`` must have disjoint n-grams."""
    for order, group in groupby(
        sorted(parts, key=attrgetter("order")), attrgetter("order")
    ):
        yield order, *map(
            np.concatenate, zip(*((part.keys, part.counts) for part in group))
        )


def _extend_codes(codes: np.ndarray, word_ids: np.ndarray, base: int) -> np.ndarray:
    return codes * base + word_ids.astype(np.int64)


def _lookup_codes(codes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``codes``, or -1. Queries are sorted for cache locality."""
    sort_idx = np.argsort(queries)
    indices = np.empty(len(queries), np.int64)
    indices[sort_idx] = np.minimum(
        codes.searchsorted(queries[sort_idx]), len(codes) - 1
    )
    indices[codes[indices] != queries] = -1
    return indices
