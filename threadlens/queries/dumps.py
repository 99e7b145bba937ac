"""Queries that read, parse and reconcile the raw text dump in ``posting_lines``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import parsing
from threadlens.operators.quality import line_accounting
from threadlens.plans.ingest import ingest_dump, quarantine_lines
from threadlens.plans.repair import repair_dump
from threadlens.queries import sql
from threadlens.runtime import new_work_folder
from threadlens.sources.dataset import Dataset
from threadlens.sources.text import read_dump, write_dump


def export_dump(dataset: Dataset) -> str:
    """Write the stored lines, unchanged, as a folder of text files and return its path."""
    dump_path = new_work_folder(dataset.spark, "dump")
    write_dump(dataset.table("posting_lines"), dump_path)
    return dump_path


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the dump through the text source, including blank lines."""
    return read_dump(spark, export_dump(Dataset(spark, data_dir))).select("value")


SCAN_LINES_SQL = "SELECT value FROM posting_lines"


def parse_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines into typed postings without writing any output."""
    return parsing.parse_postings(Dataset(spark, data_dir).table("posting_lines"))


def ingest_posting_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text files into typed and quarantine tables, and return the stored postings."""
    dump_path = export_dump(Dataset(spark, data_dir))
    return ingest_dump(spark, dump_path, new_work_folder(spark, "loaded")).postings()


PARSED_POSTINGS_SQL = f"SELECT * FROM {sql.PARSED_POSTINGS}"


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed lines with their source location and rejection reason."""
    lines = Dataset(spark, data_dir).table("posting_lines")
    return quarantine_lines(lines, new_work_folder(spark, "quarantine"))


MALFORMED_LINES_SQL = f"""
SELECT line_id, dump_file, value, reason FROM {sql.CLASSIFIED_LINES_SQL} WHERE reason IS NOT NULL
"""


def repair_posting_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the dump to pass strict mode, quarantine rejected lines and return the clean ones."""
    dataset = Dataset(spark, data_dir)
    output = new_work_folder(spark, "repaired")
    repaired = repair_dump(dataset.table("posting_lines"), dataset.languages(), output)
    return read_dump(spark, repaired.folder).select("value")


_ASCII_CASE = f"'{ascii_uppercase}', '{ascii_lowercase}'"

REPAIRED_LINES_SQL = f"""
WITH good AS {sql.PARSED_POSTINGS},
asked AS (
    SELECT posting_type, id, accepted_answer, parent_id, score, lang AS tag
    FROM good JOIN (SELECT translate(lang, {_ASCII_CASE}) AS folded,
                           arg_min(lang, lang_index) AS lang
                    FROM languages GROUP BY ALL)
         ON folded = translate(trim(good.tag, ' ' || chr(9)), {_ASCII_CASE})
    WHERE posting_type = 1
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY lang, score, accepted_answer NULLS FIRST, parent_id NULLS FIRST) = 1),
answers AS (
    SELECT * REPLACE (NULL AS tag) FROM good
    WHERE posting_type = 2 AND parent_id IN (SELECT id FROM asked)
    QUALIFY row_number() OVER (
        PARTITION BY id, parent_id ORDER BY score DESC, accepted_answer NULLS FIRST) = 1)
SELECT concat(posting_type, ',', id, ',', accepted_answer, ',', parent_id, ',', score, ',', tag)
       AS value
FROM (FROM asked UNION ALL FROM answers)
"""


def dump_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per dump file that are used for clustering or excluded, by reason."""
    dataset = Dataset(spark, data_dir)
    return line_accounting(dataset.table("posting_lines"), dataset.languages())


DUMP_LINE_ACCOUNTING_SQL = f"""
WITH good AS {sql.PARSED_POSTINGS},
asked AS (SELECT id FROM good WHERE posting_type = 1),
named AS (SELECT parent_id FROM good WHERE posting_type = 2 AND parent_id IS NOT NULL)
SELECT dump_file, fate, count(*) AS n_lines
FROM (SELECT dump_file,
             CASE WHEN reason IS NOT NULL THEN 'malformed'
                  WHEN posting_type NOT IN (1, 2) THEN 'other_type'
                  WHEN posting_type = 2 AND parent_id IS NULL THEN 'answer_without_parent'
                  WHEN posting_type = 2 AND parent_id NOT IN (FROM asked) THEN 'orphan_answer'
                  WHEN posting_type = 2 THEN 'matched_answer'
                  WHEN id NOT IN (FROM named) THEN 'unanswered_question'
                  WHEN tag IN (SELECT lang FROM languages) THEN 'usable_question'
                  ELSE 'question_without_language' END AS fate
      FROM {sql.CLASSIFIED_LINES_SQL})
GROUP BY ALL
"""
