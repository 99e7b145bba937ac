"""Build a vocabulary of the repeated words in a corpus and encode texts as word ids.

The most frequent words are broadcast. The rest stay in a table that is joined with the words
missed by the broadcast lookup. This split only affects performance, never the result.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftright,
    split,
    when,
)

from threadlens.llm import parcels
from threadlens.llm.batches import Batches, lengths_to_offsets, slice_batches
from threadlens.runtime import staged, materialise_and_clean_shuffles

# Id 0 is the text boundary marker. The next ids are classes for unknown words of 1, 2, ... bytes.
_UNKNOWN_CLASSES = 15
_FIRST_WORD_ID = _UNKNOWN_CLASSES + 1

# Words longer than _LONG_WORD bytes are broadcast only if they all fit in _LONG_WORDS_BYTES.
_LONG_WORD = 64
_LONG_WORDS_BYTES = 16 << 20

_SLICE_BYTES = 4 << 20
_ROW_NUMBER_BITS = 33


class Lexicon(NamedTuple):
    """A vocabulary of ``size`` ids: reserved ids, ``common`` words in order, then ``rare`` words.

    ``rare`` is a materialised table of ``word``, ``id`` and ``count``, or None if no word is rare.
    """

    common: Broadcast[pa.Array]
    rare: DataFrame | None
    size: int

    @property
    def first_rare_id(self) -> int:
        """The first id that requires a lookup in the ``rare`` table."""
        return _FIRST_WORD_ID + len(self.common.value)


class WordUsage(NamedTuple):
    """Occurrence counts for each reserved or common id, and the total for all rare ids.

    ``spelling`` is the surprisal of a word given its id. Its last value also applies to all
    higher ids.
    """

    common: np.ndarray
    rare: int
    spelling: np.ndarray


class EncodedTexts(NamedTuple):
    """Texts as flattened word ``ids``, with their ``lengths`` and each rare word's count."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    rare_counts: np.ndarray


def build_lexicon(rows: DataFrame, max_common_words: int) -> tuple[Lexicon, WordUsage]:
    """Assign ids to words that occur at least twice, broadcasting up to ``max_common_words``."""
    tokens = rows.select(explode(split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    length = octet_length("word")
    is_repeated = col("count") > 1
    with staged(tokens.filter("word != ''").groupBy("word").count()) as word_counts:
        word_class = when(is_repeated, _FIRST_WORD_ID).otherwise(
            least(length, lit(_UNKNOWN_CLASSES))
        )
        long_length = when(length > _LONG_WORD, length).otherwise(0)
        class_stats = word_counts.groupBy(word_class).agg(
            count("*"), F.sum("count"), F.sum(long_length)
        )
        totals = np.zeros((_FIRST_WORD_ID + 1, 3), np.int64)
        for class_id, *stats in class_stats.collect():
            totals[class_id] = stats
        distinct_counts, token_counts, long_bytes = totals.T

        repeated_df = word_counts.filter(is_repeated)
        can_broadcast = (length <= _LONG_WORD) | lit(
            bool(long_bytes[-1] <= _LONG_WORDS_BYTES)
        )
        common_df = (
            repeated_df.filter(can_broadcast)
            .orderBy(desc("count"), "word")
            .limit(max_common_words)
        )
        words, common_counts = (
            column.combine_chunks() for column in common_df.toArrow().columns
        )
        rare_df = None
        if len(words) < distinct_counts[-1]:
            rare_df = _assign_contiguous_ids(
                repeated_df.join(common_df, "word", "left_anti"),
                _FIRST_WORD_ID + len(words),
            )
    id_counts = np.concatenate(
        [[rows.count()], token_counts[1:-1], common_counts.to_numpy()]
    )
    rare_total = int(token_counts[-1] - id_counts[_FIRST_WORD_ID:].sum())
    usage = WordUsage(
        id_counts,
        rare_total,
        np.array([*(math.log(n + 1) for n in distinct_counts[:-1]), 0]),
    )
    common = rows.sparkSession.sparkContext.broadcast(words)
    return Lexicon(common, rare_df, _FIRST_WORD_ID + int(distinct_counts[-1])), usage


@contextmanager
def map_encoded(
    rows: DataFrame,
    lexicon: Lexicon,
    work: Callable[[EncodedTexts], pa.RecordBatch],
    schema: str,
) -> Iterator[DataFrame]:
    """Apply ``work`` to each encoded batch of documents and yield a DataFrame with ``schema``.

    The DataFrame is only valid inside the ``with`` block.
    """
    common = lexicon.common
    rows = rows.select("doc_id", "text")
    if lexicon.rare is None:
        yield rows.mapInArrow(
            lambda batches: map(work, _encode(common.value, batches)), schema
        )
        return

    # Stage the batches, because a retried task might produce different batch boundaries.
    packed_fields = (
        f"{name} {parcels.SQL_TYPE}" for name in ("doc_ids", "lengths", "ids", "slots")
    )
    partial_schema = f"origin BIGINT, {', '.join(packed_fields)}, sought ARRAY<STRING>"
    with staged(
        rows.mapInArrow(
            lambda batches: _build_partial_encodings(common.value, batches),
            partial_schema,
        )
    ) as partial_df:
        matches_df = (
            partial_df.select("origin", posexplode("sought").alias("slot", "word"))
            .join(lexicon.rare, "word")
            .groupBy("origin")
            .agg(expr("flatten(collect_list(array(slot, id, count))) AS found"))
        )
        joined_df = partial_df.drop("sought").join(
            matches_df.hint("merge"), "origin", "left"
        )
        yield joined_df.mapInArrow(
            lambda batches: map(work, _resolve_rare_ids(batches)), schema
        )


def _assign_contiguous_ids(words: DataFrame, first_id: int) -> DataFrame:
    """Materialise the rows and assign contiguous ``id`` values starting at ``first_id``."""
    materialised_df = materialise_and_clean_shuffles(
        words.withColumn("serial", monotonically_increasing_id())
    )
    partition_id = shiftright("serial", _ROW_NUMBER_BITS).cast("int")
    sizes = dict(materialised_df.groupBy(partition_id).count().collect())
    offsets = first_id + lengths_to_offsets(
        [sizes.get(index, 0) for index in range(max(sizes) + 1)]
    )
    offset = expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    row_number = col("serial") % (1 << _ROW_NUMBER_BITS)
    return materialised_df.select("word", (offset + row_number).alias("id"), "count")


def _lookup_word_indices(common: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in ``common``, or -1. Hashes ``words``, the much smaller side."""
    distinct = words.dictionary_encode()
    slots = pc.index_in(common, distinct.dictionary).fill_null(-1).to_numpy()
    positions = np.full(len(distinct.dictionary), -1, np.int32)
    positions[slots[slots >= 0]] = np.flatnonzero(slots >= 0)
    return positions[distinct.indices.to_numpy()]


def _encode_common_words(
    common: pa.Array, batch: pa.RecordBatch
) -> tuple[EncodedTexts, pa.Array]:
    """Return the encoded texts and the unmatched words, which are encoded by length class."""
    tokens = pc.ascii_split_whitespace(batch["text"])
    words = tokens.flatten()
    classes = np.minimum(pc.binary_length(words).to_numpy(), _UNKNOWN_CLASSES)
    positions = _lookup_word_indices(common, words)
    pa.default_memory_pool().release_unused()
    ids = np.where(positions < 0, classes, positions + _FIRST_WORD_ID)[
        classes > 0
    ].astype(np.int64)
    row_indices = pc.list_parent_indices(tokens).to_numpy()
    lengths = np.bincount(row_indices[classes > 0], minlength=len(batch))
    encoded = EncodedTexts(
        batch["doc_id"].to_numpy(), lengths, ids, np.empty(0, np.int64)
    )
    return encoded, words.filter((positions < 0) & (classes > 0))


def _encode(common: pa.Array, batches: Batches) -> Iterator[EncodedTexts]:
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        yield _encode_common_words(common, batch)[0]


def _build_partial_encodings(
    common: pa.Array, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch slice, dictionary-encoding unmatched words for the rare-word join."""
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        encoded, unmatched = _encode_common_words(common, batch)
        unmatched = unmatched.dictionary_encode()
        yield pa.record_batch(
            {
                "origin": encoded.doc_ids[:1],
                "doc_ids": [parcels.pack(encoded.doc_ids)],
                "lengths": [parcels.pack(encoded.lengths)],
                "ids": [parcels.pack_small(encoded.ids)],
                "slots": [parcels.pack(unmatched.indices.to_numpy().astype(np.int64))],
                "sought": pa.ListArray.from_arrays(
                    [0, len(unmatched.dictionary)], unmatched.dictionary
                ),
            }
        )


def _resolve_rare_ids(batches: Batches) -> Iterator[EncodedTexts]:
    """Replace length classes in each partial encoding with the rare ids matched by the join."""
    for row in parcels.iter_rows(batches):
        doc_ids, lengths, slots = (
            parcels.unpack(row[name], np.int64)
            for name in ("doc_ids", "lengths", "slots")
        )
        matches = np.array(row["found"] or [], np.int64).reshape(-1, 3)
        by_slot = np.zeros((len(slots), 2), np.int64)
        by_slot[matches[:, 0]] = matches[:, 1:]
        rare_ids, counts = by_slot[slots].T
        ids = parcels.unpack_small(row["ids"])
        ids[np.flatnonzero(ids < _FIRST_WORD_ID)[rare_ids > 0]] = rare_ids[rare_ids > 0]
        yield EncodedTexts(doc_ids, lengths, ids, counts[rare_ids > 0])
