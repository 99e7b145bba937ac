"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

import json
import random
from dataclasses import replace

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from threadlens.llm.tokens import Vocabulary, encode_batches

pytestmark = pytest.mark.usefixtures("tokenizer_files")

FRAGMENTS = [
    *"aZé1.,;:!?'\"|<>#ΣİK漢🙂\x00\x1c\u0301",
    *" " * 6,
    *"\n\t\r\x0b\u0085\u00a0\u1680\u2003\u2028\u3000",
    *("'s", "'re", "the", " The", "<|endoftext|>", "<|startoftext|>", "</w>", "Ġ"),
]


def random_fragment_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


def assert_encodes_like_tokenizer(vocabulary, texts):
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    actual = [
        token_ids.row(index).tolist()
        for doc_ids, token_ids in encode_batches(vocabulary, table.to_batches(500))
        for index in range(len(doc_ids))
    ]
    encode = Tokenizer.from_str(vocabulary.definition).encode
    for text, token_ids in zip(texts, actual, strict=True):
        assert token_ids == [
            *encode(text, add_special_tokens=False).ids,
            vocabulary.end_id,
        ], repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_mixed_whitespace_punctuation_and_scripts(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS.values()] + random_fragment_texts(
        20_000
    )
    assert_encodes_like_tokenizer(Vocabulary.load(name, 2), texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("threadlens.llm.tokens._REMEMBERED_BYTES", 2000)
    monkeypatch.setattr("threadlens.llm.tokens._SLICE_BYTES", 1000)
    texts = [random_text(seed) for seed in range(50)]
    assert_encodes_like_tokenizer(Vocabulary.load("byte_bpe_50k.json", 2), texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", 2)
    definition = json.loads(vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    prefix_space_vocabulary = replace(vocabulary, definition=json.dumps(definition))
    assert_encodes_like_tokenizer(prefix_space_vocabulary, random_fragment_texts(500))


def test_supports_token_ids_wider_than_16_bits():
    assert_encodes_like_tokenizer(
        Vocabulary.load("word_bpe_49k.json", 70_000), ["", random_text(1)]
    )
