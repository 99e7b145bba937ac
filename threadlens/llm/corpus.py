"""Read corpus tables and apply the input rules shared by all operators.

A document has a ``doc_id`` and a ``text``. Every operator follows the same rules:

- Null text is treated as empty. Text is never truncated, and invalid UTF-8 becomes U+FFFD.
- Rows with a null ``doc_id`` are dropped, because results could not reference them.
- Rows are deduplicated by ``doc_id``, keeping the one whose text sorts last.
- Other columns are ignored, regardless of name. Filters pass them through unchanged.
- An empty table produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from threadlens.operators.joins import fits_broadcast
from threadlens.runtime import cut_lineage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by non-null ``doc_id``, keeping all columns. Text is shuffled only if ids repeat."""
    valid_docs = docs.filter("doc_id IS NOT NULL")
    if not valid_docs.groupBy("doc_id").count().filter("count > 1").count():
        return valid_docs
    row = struct("*")
    selected_row = max_by(row, struct("text", to_json(row)))
    return valid_docs.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select each document's ``doc_id``, its non-null ``text`` and any extra SQL expressions."""
    doc_id = expr("bigint(doc_id) AS doc_id")
    text = text_or_empty("text").alias("text")
    return documents(docs).select(doc_id, text, *map(expr, extra_exprs))


def text_or_empty(column: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def optional_column_sql(df: DataFrame, column: str) -> str:
    """Return SQL that casts ``column`` to a string, or yields null if ``df`` has no such column."""
    return f"string({column if column in df.columns else 'NULL'})"


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents with ``rejected`` on ``doc_id``, keeping all document columns.

    The rejected ids are counted and, if small enough, broadcast to avoid shuffling the text.
    """
    rejected_ids = cut_lineage(rejected.selectExpr("doc_id AS rejected_id"))
    rejected_ids = (
        broadcast(rejected_ids) if fits_broadcast(rejected_ids) else rejected_ids
    )
    unique_docs = documents(docs)
    return unique_docs.join(
        rejected_ids, unique_docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )
