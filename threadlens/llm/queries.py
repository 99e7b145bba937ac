"""Queries that run each operator on a full corpus, given a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm.corpus import read_table
from threadlens.llm.decontamination import flag_contaminated
from threadlens.llm.exact_dedup import find_exact_copies
from threadlens.llm.host_reputation import UrlRule, filter_urls, label_pages
from threadlens.llm.language_id import (
    document_evidence,
    identify_languages,
    page_evidence,
    train_text_model,
)
from threadlens.llm.packing import pack_documents
from threadlens.llm.perplexity import (
    filter_by_perplexity,
    train_language_model,
    select_trusted_documents,
)
from threadlens.llm.sharding import assign_shards
from threadlens.llm.simhash import find_near_duplicates
from threadlens.llm.substring_dedup import remove_repeated_passages
from threadlens.llm.token_files import read_tokens, write_tokens
from threadlens.llm.tokens import Vocabulary
from threadlens.runtime import new_work_folder

# URL allow and block rules that override host reputation.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as encoded token ids, then read back token counts and checksums."""
    output_dir = new_work_folder(spark, "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    write_tokens(read_table(spark, data_dir, "documents"), vocabulary, output_dir)
    return read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model of all trusted text and flag the worst 10% per language."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return filter_by_perplexity(docs, train_language_model(trusted_docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation from labelled pages."""
    tables = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    return filter_urls(label_pages(*tables), URL_RULES)


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page, keyed by ``doc_id`` or ``page_id``."""
    docs = document_evidence(read_table(spark, data_dir, "documents"))
    pages = page_evidence(read_table(spark, data_dir, "pages"))
    combined_df = docs.unionByName(pages, allowMissingColumns=True)
    return identify_languages(
        combined_df, train_text_model(docs), keys=("doc_id", "page_id")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), shards=16
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each piece's position."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=0)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary, capacity=2048
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


EXACT_COPIES_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents)
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM normalised
    WINDOW copies AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, normalising whitespace."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, with evidence for any match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 3."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
