"""Convert texts to token ids with a pretrained tokenizer from the ``tokenizers`` library.

A tokenizer spends most of its time on words it has already seen. Each task therefore splits its
texts at boundaries the tokenizer would use anyway, encodes each distinct word once and caches it.
"""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from threadlens.llm.batches import (
    Batches,
    RaggedArray,
    make_byte_matcher,
    lengths_to_offsets,
    slice_batches,
)

# Output format of token ids: little-endian unsigned 32-bit integers in a binary column.
RESULT_ID_TYPE = "<u4"

_SPLITS_PER_TASK = 8
_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 24 << 20
_TEXTS_PER_CALL = 256

_is_whitespace = make_byte_matcher(b" \n")
_is_letter = make_byte_matcher(string.ascii_letters.encode())
_is_punctuation = make_byte_matcher(b'.,;:!?)"#$%&*')
# Excludes lead bytes that may start Unicode whitespace (C2, E1 to E3) or a special token ("<").
_starts_visible_char = make_byte_matcher(
    {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)} - {*b"<"}
)

# Markers that vocabularies use for either the first or the last token of a word.
_WORD_START, _WORD_END = "Ġ", "</w>"

# Covers every kind of word boundary, to check whether a tokenizer supports word-by-word encoding.
_PROBE_TEXT = (
    "It's a test, (isn't it)?  Yes.\nNo...\n\n\tÉté  12 a.b c;'d  \n e:f g!h i$j k&l "
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer to ship to executors, and the end id appended to every document."""

    definition: str
    end_id: int
    size: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Self:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        ids = Tokenizer.from_str(definition).get_vocab().values()
        return cls(definition, end_id, max(end_id, *ids) + 1)

    @property
    def id_type(self) -> str:
        """The narrowest dtype that fits every token id, used when ids are shuffled."""
        return "<u2" if self.size <= 1 << 16 else "<u4"


def coalesce_splits(texts: DataFrame) -> DataFrame:
    """Coalesce input splits while keeping all cores busy. Longer tasks get more word cache hits."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(max(cores, texts.rdd.getNumPartitions() // _SPLITS_PER_TASK))


def encode_batches(
    vocabulary: Vocabulary, batches: Batches
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield ``doc_id`` values with the token ids of each ``text``, including the end id."""
    encoder = _Encoder(vocabulary)
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        pa.default_memory_pool().release_unused()
        terminated_ids = np.insert(ids, offsets[1:], vocabulary.end_id)
        yield batch["doc_id"], RaggedArray(
            terminated_ids, offsets + np.arange(len(offsets))
        )


class _Encoder:
    """Encodes word by word with a cache, or whole texts if tokenization depends on adjacent words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = vocabulary.id_type
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

        tokens = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(vocabulary.size)
        ]
        self._opens_word = np.array([token.startswith(_WORD_START) for token in tokens])
        self._closes_word = np.array([token.endswith(_WORD_END) for token in tokens])

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE_TEXT, *(f"a\n\n{token} b{token}." for token in added_tokens)]
        )
        encodings_match = np.array_equal(
            self._by_word(probe).values, self._whole(probe).values
        )
        self.encode = self._by_word if encodings_match else self._whole

    def _whole(self, texts: pa.Array, at_once: int = _TEXTS_PER_CALL) -> RaggedArray:
        ids, lengths = [np.empty(0, self._id_type)], []
        for batch in batched(texts.to_numpy(False), at_once):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            rows = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(rows), self._id_type))
            lengths += map(len, rows)
        return RaggedArray(np.concatenate(ids), lengths_to_offsets(lengths))

    def _by_word(self, texts: pa.Array) -> RaggedArray:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget_latest_words()
        content = RaggedArray.of(texts)
        boundaries = _find_word_boundaries(content)
        words = (
            RaggedArray(content.values, boundaries)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        ids, offsets = RaggedArray.of(
            self._recall(words.dictionary).take(words.indices), self._id_type
        )
        return RaggedArray(ids, offsets[np.searchsorted(boundaries, content.offsets)])

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        # This argument order builds the hash table on the small input rather than the large cache.
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.match_substring_regex(
            distinct_words.take(misses), r"^ \pL+$"
        ).to_numpy(False)
        for indices, encode in (
            (misses[is_alpha], self._in_phrases),
            (misses[~is_alpha], self._whole),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            words = distinct_words.take(indices)
            self._words = pa.concat_arrays([self._words, words])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, encode(words).to_binary()]
            )
        return self._word_ids.take(cache_indices)

    def _in_phrases(self, words: pa.Array) -> RaggedArray:
        """Encode space-prefixed alphabetic words as concatenated phrases, halving the cost per word."""
        phrases = [
            "".join(batch) for batch in batched(words.to_numpy(False), _TEXTS_PER_CALL)
        ]
        ids = self._whole(pa.array(phrases, pa.string()), at_once=1).values
        is_boundary = np.append(self._opens_word[ids], True) | np.append(
            True, self._closes_word[ids]
        )
        if is_boundary.sum() != len(words) + 1:
            return self._whole(words)
        return RaggedArray(ids, np.flatnonzero(is_boundary))

    def _forget_latest_words(self) -> None:
        """Evict the newer half of the cache, since common words tend to be cached early."""
        keep_count = len(self._words) // 2
        self._words, self._word_ids = (
            self._words[:keep_count],
            self._word_ids[:keep_count],
        )


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return offsets between texts, before a word's leading whitespace, and from letter to punctuation."""
    before = texts.values[:-1]
    after = texts.values[1:]
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[:-2] = _is_whitespace(before) & _starts_visible_char(after)
    is_boundary[texts.offsets - 1] = False
    is_boundary[1:-1] |= _is_letter(before) & _is_punctuation(after)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
