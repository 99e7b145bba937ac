"""Tests that each filter stage drops exactly the expected documents and the final stage packs the rest."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import rows
from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from threadlens.runtime import materialise_to_parquet

pytestmark = pytest.mark.usefixtures("tokenizer_files")

# A synthetic benchmark item.
QUESTION = " ".join(EDGE_CASE_TEXTS[10].split()[20:45])


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def collect_doc_ids(docs_df):
    return [doc_id for (doc_id,) in rows(docs_df.select("doc_id"))]


def test_each_stage_retains_expected_edge_case_documents(spark, odd_docs, folder):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs_df, remaining_ids = odd_docs, set(EDGE_CASE_TEXTS)
    for (_, stage), dropped_ids in zip(
        filter_stages, [{-7, 0, 1, 2, 8}, {4, 5}, set(), {10}], strict=True
    ):
        docs_df, remaining_ids = (
            materialise_to_parquet(stage(spark, docs_df, folder)),
            remaining_ids - dropped_ids,
        )
        assert (
            collect_doc_ids(docs_df) == sorted(remaining_ids)
            and docs_df.dtypes == odd_docs.dtypes
        )
    assert rows(docs_df.select("doc_id", "text")) == [
        (doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id in sorted(remaining_ids)
    ]
    assert set(collect_doc_ids(pack_stage(spark, docs_df, folder))) == remaining_ids


def test_each_stage_handles_empty_input(spark, odd_docs, folder):
    empty_df = materialise_to_parquet(odd_docs.limit(0))
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_pipeline_deduplicates_and_retains_all_clean_documents(spark, folder):
    clean_texts = [random_text(seed) for seed in range(50)]
    long_text = random_text("long", 4000)
    duplicates = [
        clean_texts[3].replace(" ", "\n"),
        f"{long_text} more",
        long_text.upper(),
    ]
    texts = [*clean_texts, long_text, "404 (-:", *duplicates, f"See: {QUESTION}"]
    languages = ["en"] * (len(texts) - 1) + ["fr"]
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "lang": languages})
    pq.write_table(table, f"{folder}/documents.parquet")
    assert set(collect_doc_ids(corpus_pipeline.run(spark, folder))) == set(range(51))
