"""Tests for bounded-space best-fit packing, where every token must be packed exactly once."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_text,
    read_texts,
)
from threadlens import SettingsError
from threadlens.llm import queries
from threadlens.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from threadlens.llm.tokens import Vocabulary

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def vocabulary(tokenizer_files):
    return Vocabulary.load(TOKENIZER, end_id=0)


def reference_best_fit(lengths, capacity, max_open_bins):
    """Yield each item's offset in its bin, using a linear search over the open bins."""
    fill_levels = []
    for length in lengths:
        offset = max(
            (level for level in fill_levels if level + length <= capacity), default=0
        )
        if offset:
            fill_levels.remove(offset)
        if offset + length < capacity:
            if len(fill_levels) == max_open_bins:
                fill_levels.remove(max(fill_levels))
            fill_levels.append(offset + length)
        yield offset


def expected_pieces(texts, capacity):
    for doc_id, token_ids in sorted(reference_token_ids(texts, TOKENIZER, 0).items()):
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def validate_contiguous_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for *_, length, _, sequence_id, offset in pieces:
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return sequences


@pytest.mark.parametrize("limit", [1, 2, 7, 1000])
def test_bitset_packer_matches_linear_search(limit):
    lengths = random.Random(limit).choices(range(1, 41), k=3000)
    packer = BestFitPacker(40, limit)
    assert [packer.place(length)[1] for length in lengths] == list(
        reference_best_fit(lengths, 40, limit)
    )


def test_closes_fullest_bin_first():
    packer = BestFitPacker(capacity=10, limit=2)
    assert [packer.place(length) for length in (6, 9, 7, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


def test_splits_and_packs_edge_case_documents_without_token_loss(odd_docs, vocabulary):
    pieces = rows(
        pack_documents(odd_docs, vocabulary, 200, open_bins=3, stream_documents=5)
    )
    assert [piece[:5] for piece in pieces] == list(
        expected_pieces(EDGE_CASE_TEXTS, 200)
    )
    validate_contiguous_sequences(pieces, 200)


def test_document_at_exact_capacity_is_not_split(corpus, vocabulary):
    pieces = rows(pack_documents(corpus(["a " * 7, "a " * 8]), vocabulary, capacity=8))
    assert [piece[:4] for piece in pieces] == [(0, 0, 0, 8), (1, 0, 0, 8), (1, 1, 8, 1)]


def test_packing_is_partition_independent_and_assembles_into_sequences(
    corpus, vocabulary
):
    docs_df = corpus([random_text(seed, seed % 40) for seed in range(90)])
    packed_df = pack_documents(docs_df, vocabulary, 64, stream_documents=40)
    pieces = rows(packed_df)
    assert (
        rows(
            pack_documents(docs_df.repartition(5), vocabulary, 64, stream_documents=40)
        )
        == pieces
    )
    for sequence_id, length, token_bytes, doc_ids, offsets in rows(
        assemble_sequences(packed_df)
    ):
        sequence_pieces = [
            piece
            for piece in sorted(pieces, key=lambda row: row[6])
            if piece[5] == sequence_id
        ]
        assert (token_bytes, 4 * length) == (
            b"".join(piece[4] for piece in sequence_pieces),
            len(token_bytes),
        )
        assert list(zip(doc_ids, offsets)) == [
            (piece[0], piece[6]) for piece in sequence_pieces
        ]


def test_handles_empty_input_and_rejects_invalid_settings(corpus, vocabulary):
    assert rows(pack_documents(corpus([]), vocabulary)) == []
    with pytest.raises(SettingsError):
        pack_documents(corpus([]), vocabulary, open_bins=0)


@pytest.mark.usefixtures("tokenizer_files")
def test_packed_pieces_query_has_low_padding_overhead(spark, medium_site):
    pieces = rows(queries.packed_pieces(spark, medium_site))
    expected = expected_pieces(read_texts(medium_site), 2048)
    assert [piece[:5] for piece in pieces] == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    assert (
        len(validate_contiguous_sequences(pieces, 2048))
        < 1.02 * sum(piece[3] for piece in pieces) / 2048
    )
