"""Pack documents into sequences by bounded-space online best fit (Csirik, Johnson 2001)."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadlens.errors import SettingsError
from threadlens.llm.batches import Batches, RaggedArray, concat_ranges, slice_batches
from threadlens.llm.corpus import texts
from threadlens.llm.tokens import (
    RESULT_ID_TYPE,
    Vocabulary,
    encode_batches,
    coalesce_splits,
)

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT"


class BestFitPacker:
    """Best-fit bin packer with at most ``limit`` open bins, indexed by remaining capacity.

    Bit ``r`` of a bitmask is set while an open bin has remaining capacity ``r``. An item's best fit
    is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity = capacity
        self._limit = limit
        self._rooms = 0
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset."""
        if self._rooms >> length:
            bin_id, remaining = self._take(least_room=length)
        else:
            bin_id, remaining = self._started, self._capacity
            self._started += 1
        if remaining > length:
            if self._open == self._limit:
                self._take(least_room=0)
            self._bins_by_room[remaining - length].append(bin_id)
            self._rooms |= 1 << (remaining - length)
            self._open += 1
        return bin_id, self._capacity - remaining

    def _take(self, least_room: int) -> tuple[int, int]:
        candidate_mask = self._rooms >> least_room
        remaining = least_room + (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins_by_room[remaining].pop()
        if not self._bins_by_room[remaining]:
            self._rooms ^= 1 << remaining
        self._open -= 1
        return bin_id, remaining


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    open_bins: int = 1024,
    stream_documents: int = 16_384,
) -> DataFrame:
    """Assign each document piece a ``sequence_id`` and an ``offset`` within that sequence.

    Only documents longer than ``capacity`` tokens are split, into full pieces and a remainder.
    Each row has the ``doc_id``, the ``piece`` index, its ``start`` in the document, its ``length``
    and its ``ids``. Pieces are hash-partitioned into one stream per ``stream_documents`` documents.
    Each stream is packed in id order with ``open_bins`` bins, so the result is independent of input
    partitioning and task retries, and long documents and hot sources do not cause skew.

    A null or empty text yields one piece containing the end id. Ties between bins go to the most
    recently used. See ``corpus`` for null and duplicate ids, extra columns and empty tables.
    """
    if min(capacity, open_bins, stream_documents) < 1:
        raise SettingsError(
            "capacity, open bins and documents per stream must be positive"
        )
    rows = texts(docs)
    streams = max(1, math.ceil(rows.count() / stream_documents))
    return (
        coalesce_splits(rows)
        .mapInArrow(
            partial(_split_into_pieces, vocabulary, capacity),
            f"{_PIECE_SCHEMA}, ids BINARY",
        )
        .selectExpr("*", f"int(pmod(xxhash64(doc_id, piece), {streams})) AS stream")
        .repartitionById(streams, "stream")
        .sortWithinPartitions("doc_id", "piece")
        .mapInArrow(
            partial(_pack_stream, capacity, open_bins, streams, vocabulary.id_type),
            f"{_PIECE_SCHEMA}, ids BINARY, sequence_id BIGINT, offset BIGINT",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS length"),
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
            expr("sort_array(collect_list(struct(offset, doc_id))) AS parts"),
        )
        .selectExpr(
            "* EXCEPT (parts)", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
        )
    )


def _split_into_pieces(
    vocabulary: Vocabulary, capacity: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids in encode_batches(vocabulary, batches):
        piece_counts = -(-ids.lengths // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        starts = np.repeat(ids.offsets[:-1], piece_counts) + piece_indices * capacity
        pieces = RaggedArray(ids.values, np.append(starts, len(ids.values)))
        yield pa.record_batch(
            {
                "doc_id": np.repeat(doc_ids.to_numpy(), piece_counts),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": pieces.lengths,
                "ids": pieces.to_binary(),
            }
        )


def _pack_stream(
    capacity: int, open_bins: int, streams: int, id_type: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    packer = BestFitPacker(capacity, open_bins)
    for batch in slice_batches(batches, "ids"):
        bin_ids, offsets = zip(*map(packer.place, batch["length"].to_pylist()))
        yield pa.record_batch(
            {
                **{
                    name: batch[name] for name in ("doc_id", "piece", "start", "length")
                },
                "ids": RaggedArray.of(batch["ids"], id_type)
                .astype(RESULT_ID_TYPE)
                .to_binary(),
                "sequence_id": np.array(bin_ids) * streams + batch["stream"].to_numpy(),
                "offset": np.array(offsets),
            }
        )
