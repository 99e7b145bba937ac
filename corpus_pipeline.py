"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
All but the last filter rows and preserve the schema. Every stage handles nulls, duplicate rows,
extra columns and empty tables as described in ``threadlens.llm.corpus``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm.corpus import read_table, without
from threadlens.llm.decontamination import find_leaks
from threadlens.llm.exact_dedup import find_exact_copies
from threadlens.llm.language_id import (
    document_evidence,
    identify_languages,
    train_text_model,
)
from threadlens.llm.packing import assemble_sequences, pack_documents
from threadlens.llm.simhash import find_near_duplicates
from threadlens.llm.tokens import Vocabulary
from threadlens.runtime import session_builder, materialise_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined or uncertain, such as those without letters."""
    evidence = document_evidence(docs)
    return without(
        docs,
        identify_languages(evidence, train_text_model(evidence)).filter("NOT kept"),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the lowest id in each group."""
    return without(docs, find_exact_copies(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicates (SimHash distance <= 3)."""
    components = find_near_duplicates(docs, shingle_words=3, radius=3)
    return without(docs, components.filter("doc_id != component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's ``benchmark`` table."""
    return without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's token ids and checksum."""
    chunks = pack_documents(
        docs, Vocabulary.load("word_bpe_49k.json", end_id=0), capacity=2048
    )
    return chunks.selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the stages on a corpus folder and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
