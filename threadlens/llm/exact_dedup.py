"""Exact document deduplication based on content-defined chunking.

Each text is represented by a recipe: its ordered list of chunk hashes, about 1/60 of its size.
Only recipes are grouped and joined. Chunk bytes are shuffled once, to check for hash collisions,
and are deduplicated within each task before that shuffle.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadlens.errors import DataQualityError, SettingsError
from threadlens.llm.batches import Batches, as_bytes, slice_batches
from threadlens.llm.chunking import ChunkSizes, chunk_bounds
from threadlens.llm.corpus import texts
from threadlens.operators.joins import skew_join
from threadlens.runtime import cut_lineage

CHUNK_SIZES = ChunkSizes(least=256, usual=1024, greatest=8192)

_DIGEST_BYTES = hashlib.sha256().digest_size


def find_exact_copies(
    docs: DataFrame, sizes: ChunkSizes = CHUNK_SIZES, identifier_bytes: int = 16
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every document.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    The digest is computed on this normalised text. The lowest ``doc_id`` in each duplicate group is
    kept. A chunk id is the first ``identifier_bytes`` of its SHA-256; ids are widened on collision.

    Null and empty texts share the empty recipe, so they match each other but not whitespace-only
    text. See ``corpus`` for the handling of null and duplicate ids, extra columns and empty input.
    """
    if identifier_bytes < 1:
        raise SettingsError("identifiers need at least one byte")
    texts_df = texts(docs)
    width = _find_collision_free_width(texts_df, sizes, identifier_bytes)
    recipes_df = cut_lineage(
        texts_df.mapInArrow(
            partial(_build_chunk_recipes, sizes, width),
            "doc_id BIGINT, recipe ARRAY<BINARY>, text_sha256 STRING",
        )
    )
    groups_df = recipes_df.groupBy("recipe").agg(
        expr("min(doc_id) AS keep_id"), expr("count(*) AS group_size")
    )
    return skew_join(recipes_df, groups_df, ["recipe"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def _find_collision_free_width(
    texts_df: DataFrame, sizes: ChunkSizes, width: int
) -> int:
    """Return a collision-free chunk id width, doubling ``width`` as often as needed."""
    chunks_df = texts_df.select("text").mapInArrow(
        partial(_chunk_id_batches, sizes, width), "identifier BINARY, chunk BINARY"
    )
    if (
        not chunks_df.distinct()
        .groupBy("identifier")
        .count()
        .filter("count > 1")
        .count()
    ):
        return width
    if width >= _DIGEST_BYTES:
        raise DataQualityError("two different chunks have the same SHA-256")
    return _find_collision_free_width(texts_df, sizes, 2 * width)


def _split_chunks(text: bytes, sizes: ChunkSizes) -> list[bytes]:
    # The brackets prevent leading and trailing whitespace from being stripped.
    normalised = b" ".join((b"[" + text + b"]").split())[1:-1]
    return [
        normalised[start:stop]
        for start, stop in pairwise(chunk_bounds(normalised, sizes))
    ]


def _hash_chunks(chunks: list[bytes], width: int) -> list[bytes]:
    return [hashlib.sha256(chunk).digest()[:width] for chunk in chunks]


def _chunk_id_batches(
    sizes: ChunkSizes, width: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks = [
            chunk
            for text in as_bytes(batch["text"])
            for chunk in _split_chunks(text, sizes)
        ]
        if chunks:
            yield pa.record_batch(
                {"identifier": _hash_chunks(chunks, width), "chunk": chunks}
            )


def _build_chunk_recipes(
    sizes: ChunkSizes, width: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_chunks = [_split_chunks(text, sizes) for text in as_bytes(batch["text"])]
        recipes = [_hash_chunks(chunks, width) for chunks in doc_chunks]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "recipe": pa.array(recipes, pa.list_(pa.binary())),
                "text_sha256": [
                    hashlib.sha256(b"".join(chunks)).hexdigest()
                    for chunks in doc_chunks
                ],
            }
        )
