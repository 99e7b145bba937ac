"""Store a corpus as one entropy-coded stream of token ids, in ascending ``doc_id`` order.

A token folder contains::

    blocks/         one row per rANS block, in stream order; Parquet serves as the container
    manifest.json   the frequency table shared by all blocks, and each file's start offset

A block contains whole documents and needs only the manifest to be decoded. It stores its document
list, its checkpoints, a CRC-32 of the stored bytes and a CRC-32 of the token ids. The manifest is
written last, so a folder without one is incomplete.
"""

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadlens.llm import rans
from threadlens.llm.batches import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    slice_batches,
)
from threadlens.llm.corpus import texts
from threadlens.llm.tokens import (
    RESULT_ID_TYPE,
    Vocabulary,
    encode_batches,
    coalesce_splits,
)
from threadlens.runtime import materialise_to_parquet
from threadlens.sources.files import FileStore

BLOCK_TOKENS = 1 << 20

# The NumPy dtype of each binary column in a block.
_ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<i8",
    "states": "<i8",
    "positions": "<i8",
    "words": "<u4",
}

_BLOCK_SCHEMA = (
    "file_no BIGINT, start_in_file BIGINT, n_tokens BIGINT, first_id BIGINT, last_id BIGINT, "
    + "".join(f"{name} BINARY, " for name in _ARRAY_DTYPES)
    + "stored_crc32 BIGINT, ids_crc32 BIGINT"
)

# Blocks are large, incompressible rows. Small row groups keep reader memory usage low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_FULL_ID_RANGE = (-(2**63), 2**63 - 1)


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize every document and write the token ids to ``folder``, which must be new.

    Texts are tokenized once. The ids are counted over the whole corpus, sorted by document in one
    shuffle and encoded in blocks of at most ``block_tokens``; a longer document gets its own block.
    A null or empty text produces only the end id, and an empty table produces a folder that reads
    back empty. See ``corpus`` for null and duplicate ids and extra columns.
    """
    spark = docs.sparkSession
    tokenized = materialise_to_parquet(
        coalesce_splits(texts(docs)).mapInArrow(
            partial(_tokenize, vocabulary), "doc_id BIGINT, ids BINARY"
        ),
        compression="zstd",
    )
    frequencies = rans.scale_counts(_count_token_ids(tokenized, vocabulary))
    (
        tokenized.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .selectExpr("*", "spark_partition_id() AS file_no")
        .mapInArrow(
            partial(_encode_blocks, frequencies, vocabulary.id_type, block_tokens),
            _BLOCK_SCHEMA,
        )
        .write.options(**_PARQUET_OPTIONS)
        .parquet(f"{folder}/blocks")
    )
    sizes = dict(
        _read_blocks(spark, folder).groupBy("file_no").sum("n_tokens").collect()
    )
    starts = lengths_to_offsets(
        [sizes.get(file_no, 0) for file_no in range(max(sizes, default=0) + 1)]
    )
    manifest = {"frequencies": frequencies.tolist(), "file_starts": starts.tolist()}
    FileStore(spark, folder).create_text(
        f"{folder}/manifest.json", json.dumps(manifest)
    )


def read_tokens(
    spark: SparkSession, folder: str, between: tuple[int, int] = _FULL_ID_RANGE
) -> DataFrame:
    """Read each stored document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``between`` filters to an inclusive ``doc_id`` range: blocks outside it are skipped, and
    decoding begins at the nearest checkpoint. A checksum mismatch in a block fails the read.
    """
    manifest = json.loads(FileStore(spark, folder).read_text(f"{folder}/manifest.json"))
    return (
        _read_blocks(spark, folder)
        .filter(f"last_id >= {between[0]} AND first_id <= {between[1]}")
        .mapInArrow(
            partial(_decode_blocks, manifest, between),
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _tokenize(vocabulary: Vocabulary, batches: Batches) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids in encode_batches(vocabulary, batches):
        yield pa.record_batch({"doc_id": doc_ids, "ids": ids.to_binary()})


def _count_token_ids(tokenized: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                RaggedArray.of(batch["ids"], id_type).values, minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    summed = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id BIGINT, n BIGINT")
        .groupBy("id")
        .sum("n")
    )
    ids, sums = (column.to_numpy() for column in summed.toArrow().columns)
    totals = np.zeros(vocab_size, np.int64)
    totals[ids] = sums
    return totals


def _stored_crc32(row: dict) -> int:
    return zlib.crc32(b"".join(row[name] for name in _ARRAY_DTYPES))


def _encode_blocks(
    frequencies: np.ndarray, id_type: str, block_tokens: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    coder, start = rans.RansCoder(frequencies), 0
    for batch in slice_batches(
        batches, "ids", block_tokens * np.dtype(id_type).itemsize
    ):
        doc_ids = batch["doc_id"].to_numpy()
        ids = RaggedArray.of(batch["ids"], id_type)
        block = coder.encode(ids.values)
        arrays = {"doc_ids": doc_ids, "lengths": ids.lengths, **block._asdict()}
        row = {
            "file_no": batch["file_no"][0].as_py(),
            "start_in_file": start,
            "n_tokens": block.size,
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
            **{
                name: arrays[name].astype(dtype).tobytes()
                for name, dtype in _ARRAY_DTYPES.items()
            },
        }
        row["stored_crc32"] = _stored_crc32(row)
        row["ids_crc32"] = zlib.crc32(ids.values.astype(RESULT_ID_TYPE))
        yield pa.RecordBatch.from_pylist([row])
        start += block.size


def _decode_blocks(
    manifest: dict, between: tuple[int, int], batches: Batches
) -> Iterator[pa.RecordBatch]:
    coder = rans.RansCoder(np.array(manifest["frequencies"]))
    for row in (
        row for batch in slice_batches(batches, "words") for row in batch.to_pylist()
    ):
        if _stored_crc32(row) != row["stored_crc32"]:
            raise OSError(
                f"the block from document {row['first_id']} fails its checksum"
            )
        doc_ids, lengths, states, positions, words = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        start = doc_ids.searchsorted(between[0])
        stop = doc_ids.searchsorted(between[1], "right")
        if start >= stop:
            continue
        offsets = lengths_to_offsets(lengths)[start : stop + 1]
        block = rans.EncodedBlock(
            lengths.sum(), states.reshape(len(positions), -1), positions, words
        )
        ids = coder.decode(block, offsets[0], offsets[-1]).astype(
            RESULT_ID_TYPE, copy=False
        )
        if len(ids) == block.size and zlib.crc32(ids) != row["ids_crc32"]:
            raise OSError(
                f"the ids from document {row['first_id']} fail their checksum"
            )
        block_start = manifest["file_starts"][row["file_no"]] + row["start_in_file"]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": block_start + offsets[:-1],
                "n_tokens": lengths[start:stop],
                "ids": RaggedArray(ids, offsets - offsets[0]).to_binary(),
            }
        )
