"""Deduplicate passages by finding runs of content-defined chunks that repeat earlier text."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest

from threadlens.llm.batches import Batches, as_bytes, slice_batches
from threadlens.llm.chunking import ChunkSizes, chunk_bounds
from threadlens.llm.corpus import texts
from threadlens.operators.joins import salted_join, find_hot_keys_from_counts
from threadlens.runtime import materialise_to_parquet

CHUNK_SIZES = ChunkSizes(least=8, usual=32, greatest=256)

Span = tuple[int, int]

# A chunk's start and size, and whether its document is the first to contain it.
Chunk = tuple[int, int, bool]

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_MAX_WORD_BYTES = 40
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_WORD_END = re.compile(rb"\S{0,%d}\s" % _MAX_WORD_BYTES)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, sizes: ChunkSizes = CHUNK_SIZES
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document's ``text``.

    Runs of ASCII whitespace are collapsed to one space before chunking and hashing, so rewrapped
    or reindented copies still match. A chunk is a duplicate if its 64-bit digest occurs under a
    lower ``doc_id`` or earlier in the same text. Adjacent duplicates form a passage, which is
    removed if its normalized length is at least ``min_bytes``, so common phrases and chance hash
    collisions are harmless. The chunks at both ends of a copy include surrounding text and are
    retained, about ten words in total. The defaults still comfortably detect a fifty-word copy.

    Words are never split. ``removed`` lists the spans as byte offsets into the original text, and
    ``removed_bytes`` is their total length. ``shared_bytes`` covers all passages that occur more
    than once, including first occurrences, which are retained.

    Null and empty texts are returned empty, as are sufficiently long duplicates of a whole text.
    See ``corpus`` for null and duplicate ids, extra columns and empty tables.
    """
    doc_texts = texts(docs)
    # Chunking twice is cheaper than storing a row for every few words of the corpus.
    chunks = doc_texts.mapInArrow(
        partial(_hash_chunks, sizes),
        "digest BIGINT, doc_id BIGINT, start INT, size INT",
    )
    shared_digests = materialise_to_parquet(
        chunks.groupBy("digest")
        .agg(expr("min(doc_id) AS first_id"), expr("count(*) AS uses"))
        .filter("uses > 1")
    )
    hot_keys = find_hot_keys_from_counts(shared_digests, ["digest"], "uses")
    shared_chunks_by_doc = (
        salted_join(chunks, shared_digests.drop("uses"), ["digest"], "inner", hot_keys)
        .selectExpr(
            "doc_id", "struct(start, size, doc_id = first_id AS at_home) AS chunk"
        )
        .groupBy("doc_id")
        .agg(expr("collect_list(chunk) AS shared"))
    )
    return doc_texts.join(shared_chunks_by_doc, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_passages, min_bytes),
        "doc_id BIGINT, text STRING, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>,"
        " removed_bytes BIGINT, shared_bytes BIGINT",
    )


def _normalize_whitespace(text: bytes) -> bytes:
    """Collapse each run of whitespace to a single space."""
    normalized = text.translate(_WHITESPACE_TO_SPACE)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized


def _map_to_original_offsets(text: bytes) -> np.ndarray:
    """Map each byte offset in the normalized text, including its end, to an offset in ``text``."""
    is_space = np.frombuffer(text.translate(_WHITESPACE_TO_SPACE), np.uint8) == ord(" ")
    return np.flatnonzero(
        np.concatenate([[True], ~(is_space[1:] & is_space[:-1]), [True]])
    )


def _hash_chunks(sizes: ChunkSizes, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        digests, starts, stops, counts = [], [], [], []
        for text in as_bytes(batch["text"]):
            normalized = _normalize_whitespace(text)
            bounds = chunk_bounds(normalized, sizes, cut_cycles=True)
            digests += [
                xxh3_64_intdigest(normalized[start:stop])
                for start, stop in pairwise(bounds)
            ]
            if len(normalized) < len(text):
                bounds = _map_to_original_offsets(text)[bounds].tolist()
            starts += bounds[:-1]
            stops += bounds[1:]
            counts.append(len(bounds) - 1)
        starts = np.array(starts, np.int32)
        yield pa.record_batch(
            {
                "digest": np.array(digests, np.uint64).view(np.int64),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                "start": starts,
                "size": np.array(stops, np.int32) - starts,
            }
        )


def _remove_duplicate_passages(
    min_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        deduped_texts = []
        removed_spans = []
        shared_spans = []
        for text, shared_chunks in zip(as_bytes(batch["text"]), batch["shared"]):
            fields = shared_chunks.values.flatten() if shared_chunks.is_valid else []
            chunks = sorted(zip(*(field.to_numpy(False).tolist() for field in fields)))
            passages = _merge_adjacent_chunks(
                text, _find_duplicate_chunks(text, chunks), min_bytes
            )
            spans = [
                _trim_to_word_boundaries(text, start, stop) for start, stop in passages
            ]
            gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
            deduped_texts.append(
                b"".join(text[before[1] : after[0]] for before, after in gaps)
            )
            removed_spans.append(
                [(start, stop) for start, stop in spans if start < stop]
            )
            shared_spans.append(_merge_adjacent_chunks(text, chunks, min_bytes))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "removed_bytes": list(map(_total_bytes, removed_spans)),
                "shared_bytes": list(map(_total_bytes, shared_spans)),
            }
        )


def _find_duplicate_chunks(
    text: bytes, shared_chunks: Iterable[Chunk]
) -> Iterator[Chunk]:
    """Yield the shared chunks, skipping each chunk's first occurrence in the corpus."""
    seen = set()
    for start, size, is_first_doc in shared_chunks:
        if (
            is_first_doc
            and (content := _normalize_whitespace(text[start : start + size]))
            not in seen
        ):
            seen.add(content)
        else:
            yield start, size, is_first_doc


def _merge_adjacent_chunks(
    text: bytes, chunks: Iterable[Chunk], min_bytes: int
) -> list[Span]:
    """Merge adjacent chunks into spans, keeping those with at least ``min_bytes`` once normalized."""
    runs: list[Span] = []
    for start, size, _ in chunks:
        run_start = runs.pop()[0] if runs and runs[-1][1] == start else start
        runs.append((run_start, start + size))
    return [
        (start, stop)
        for start, stop in runs
        if stop - start >= min_bytes
        and len(_normalize_whitespace(text[start:stop])) >= min_bytes
    ]


def _total_bytes(spans: Iterable[Span]) -> int:
    return sum(stop - start for start, stop in spans)


def _trim_to_word_boundaries(text: bytes, start: int, stop: int) -> Span:
    """Trim a span to word boundaries, or to UTF-8 character boundaries in scripts without spaces."""
    if start > 0 and (head := _WORD_END.match(text, start - 1, stop)):
        start = head.end()
    last_bytes = text[max(start, stop - _MAX_WORD_BYTES) : stop]
    if stop < len(text) and (tail := _WORD_END.match(last_bytes[::-1])):
        stop -= tail.end() - 1
    while start < stop and text[start] & 0xC0 == 0x80:
        start += 1
    while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop
