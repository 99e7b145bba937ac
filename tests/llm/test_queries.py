"""Tests that every query handles empty tables and tables whose non-ID columns are all null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from threadlens.llm import queries

pytestmark = pytest.mark.usefixtures("tokenizer_files")

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "pages": ["page_id", "url", "html", "host", "good", "text"],
    "labels": ["doc_id", "quality", "toxic", "good"],
    "benchmark": ["item_id", "text", "doc_id"],
}

# Expected output row count for each query when every input table has one row.
QUERIES = {
    queries.stored_tokens: 1,
    queries.texts_without_repeats: 1,
    queries.document_quality: 1,
    queries.url_verdicts: 1,
    queries.identified_languages: 2,
    queries.balanced_shards: 1,
    queries.packed_pieces: 1,
    queries.exact_copies: 1,
    queries.benchmark_leaks: 1,
    queries.near_copies: 1,
}


@pytest.mark.parametrize("size", [0, 1])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_empty_and_id_only_tables(spark, tmp_path, query, size):
    for table_name, (id_column, *null_columns) in COLUMNS.items():
        columns = {id_column: pa.array(range(size), pa.int64())} | dict.fromkeys(
            null_columns, pa.nulls(size)
        )
        pq.write_table(pa.table(columns), tmp_path / f"{table_name}.parquet")
    assert len(query(spark, str(tmp_path)).collect()) == size * QUERIES[query]
