"""Sample texts for the tests. All prose, words and addresses here are synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from threadlens.runtime import create_small_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion ly wh".split(),
    "de": "en ch ge ung sch ein keit lich zu ver ä ö ü ß pf tz".split(),
    "fr": "é è ou le ai oi eau ment que eux ier ç ê aux elle vi".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "count row ids start size digest shard slot recipe fingerprint node kept site outcome weight"
    " item_id stream piece declared host keys task perplexity"
).split()


def random_text(seed, num_words=60, lang="en"):
    """Generate seeded random text with one to four syllables per word."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = {
    -(2**63): random_text("lowest"),
    -7: None,
    0: "",
    1: " \t\r\n\x0b\x0c",
    2: "a",
    3: random_text("copied"),
    4: random_text("copied"),
    5: random_text("copied").replace(" ", " \n\t"),
    6: random_text("long", 40_000),
    7: "x" * 3000,
    8: "漢字かな交じり文" * 60 + " 🙂\u00a0\u2003 İẞ \x00",
    9: random_text("twice", lang="de"),
    10: random_text("conflict", lang="fr"),
    2**63 - 1: random_text("highest"),
}


def edge_case_documents(spark):
    """Load ``EDGE_CASE_TEXTS`` with duplicate rows and ids, null ids and column name collisions."""
    extra_rows = [
        (9, EDGE_CASE_TEXTS[9]),
        (10, None),
        (10, " lesser"),
        (None, random_text("no id")),
        (None, None),
    ]
    languages = {-7: None, 2: None, 8: "??", 9: "de", 10: "fr"}
    rows = [
        (
            doc_id,
            text,
            languages.get(doc_id, "en"),
            None if doc_id in (0, 3) else "forum",
        )
        for doc_id, text in [*EDGE_CASE_TEXTS.items(), *extra_rows]
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    )
    clashing_columns = {
        name: create_map(lit(name), lit(1)) for name in CLASHING_COLUMNS
    }
    return docs.coalesce(2).withColumns(clashing_columns)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def load_reference_tokenizer(tokenizer_file):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / tokenizer_file))


def reference_token_ids(texts, tokenizer_file, end_id):
    """Encode each full text directly with the tokenizer and append ``end_id``."""
    encode = load_reference_tokenizer(tokenizer_file).encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text in texts.items()
    }
