"""Data quality checks for the typed postings table and the run settings."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import quality
from threadlens.operators.points import (
    answered_questions,
    count_points,
    language_scores,
    rows_per_language,
)
from threadlens.operators.run_settings import validate_runs
from threadlens.queries import sql
from threadlens.sources.dataset import Dataset

# Expected point count for a complete export.
EXPECTED_POINTS = 2_121_822


def validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven data quality checks, flagging which fail a strict run and which only drop rows."""
    data = Dataset(spark, data_dir)
    return quality.validate_postings(data.table("postings"), data.languages())


VALIDATE_POSTINGS_SQL = """
WITH asked AS (
    SELECT *, EXISTS (FROM postings a WHERE a.posting_type = 2 AND a.parent_id = q.id) AS answered
    FROM postings q WHERE posting_type = 1)
SELECT 'answer_without_parent' AS check_name, true AS fatal, count(*) AS n_rows,
       min(id) AS lowest_id
FROM postings WHERE posting_type = 2 AND parent_id IS NULL
UNION ALL SELECT 'answered_without_tag', true, count(*), min(id)
FROM asked WHERE answered AND tag IS NULL
UNION ALL SELECT 'answered_unknown_tag', true, count(*), min(id)
FROM asked WHERE answered AND tag NOT IN (SELECT lang FROM languages)
UNION ALL SELECT 'orphan_answer', false, count(*), min(id) FROM postings
WHERE posting_type = 2 AND parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM asked)
UNION ALL SELECT 'unanswered_question', false, count(*), min(id) FROM asked WHERE NOT answered
UNION ALL SELECT 'other_type', false, count(*), min(id)
FROM postings WHERE posting_type NOT IN (1, 2)
UNION ALL SELECT 'repeated_id', false, count(*), min(id)
FROM postings WHERE id IN (SELECT id FROM postings GROUP BY id HAVING count(*) > 1)
"""


def vector_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the point count against ``EXPECTED_POINTS``, reporting a mismatch without raising."""
    data = Dataset(spark, data_dir)
    answered = answered_questions(data.table("postings"), data.languages())
    return count_points(answered, EXPECTED_POINTS)


VECTOR_COUNT_CHECK_SQL = f"""
SELECT count(*) AS answered_questions, count(lang) AS point_count,
       count(*) - count(lang) AS without_language, {EXPECTED_POINTS}::BIGINT AS expected_count,
       count(lang) = {EXPECTED_POINTS} AS passed
FROM {sql.questions()} LEFT JOIN languages ON lang = tag WHERE high_score IS NOT NULL
"""


def check_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has valid settings and enough points to sample its initial centroids."""
    data = Dataset(spark, data_dir)
    languages = data.languages()
    scores = language_scores(data.table("postings"), languages)
    validated_runs = validate_runs(
        data.table("run_settings"), rows_per_language(scores, languages)
    )
    return validated_runs.select(
        "run_name", "seeding", "needed", "available", "verdict"
    )


CHECK_RUN_SETTINGS_SQL = f"""
WITH supply AS (
    SELECT count(question_id) AS n
    FROM languages LEFT JOIN {sql.select_question_points()} USING (lang) GROUP BY lang)
SELECT run_name, if(spread < 500, 'uniform', 'stratified') AS seeding,
       CASE WHEN flaw IS NULL THEN if(spread < 500, k, k // 15)::BIGINT END AS needed,
       CASE WHEN flaw IS NULL THEN if(spread < 500, overall, scarcest)::BIGINT END AS available,
       coalesce(flaw, if(available < needed, 'too_few_points', 'ok')) AS verdict
FROM (SELECT *, (SELECT sum(n) FROM supply) AS overall, (SELECT min(n) FROM supply) AS scarcest,
             CASE WHEN spread <= 0 THEN 'bad_spread'
                  WHEN k <= 0 OR k % 15 <> 0 THEN 'bad_k' END AS flaw
      FROM run_settings)
"""


def repeated_posting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate posting ids; ``differing`` is empty for exact duplicates."""
    return quality.repeated_ids(Dataset(spark, data_dir).table("postings"))


REPEATED_POSTING_IDS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT postings) AS n_versions,
       concat_ws(',', if(count(DISTINCT [posting_type]) > 1, 'posting_type', NULL),
                      if(count(DISTINCT [accepted_answer]) > 1, 'accepted_answer', NULL),
                      if(count(DISTINCT [parent_id]) > 1, 'parent_id', NULL),
                      if(count(DISTINCT [score]) > 1, 'score', NULL),
                      if(count(DISTINCT [tag]) > 1, 'tag', NULL)) AS differing
FROM postings GROUP BY id HAVING count(*) > 1
"""


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers dropped by the join to questions, with the reason for each."""
    return quality.orphan_answers(Dataset(spark, data_dir).table("postings"))


ORPHAN_ANSWERS_SQL = """
SELECT id AS answer_id, parent_id, score,
       CASE WHEN parent_id IS NULL THEN 'no_parent'
            WHEN parent_id IN (SELECT id FROM postings) THEN 'parent_not_question'
            ELSE 'parent_missing' END AS reason
FROM postings a
WHERE posting_type = 2
  AND NOT EXISTS (FROM postings q WHERE q.posting_type = 1 AND q.id = a.parent_id)
"""


def unknown_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags outside the vocabulary, the questions they cost, and likely misspellings."""
    data = Dataset(spark, data_dir)
    return quality.unknown_tags(data.table("postings"), data.languages())


UNKNOWN_TAGS_SQL = """
SELECT tag, count(DISTINCT id) AS n_questions,
       count(DISTINCT id) FILTER (
           id IN (SELECT parent_id FROM postings WHERE posting_type = 2)) AS n_answered,
       (SELECT arg_min(lang, lang_index) FROM languages
        WHERE lower(lang) = translate(trim(tag, ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz')) AS suggested_lang
FROM postings WHERE posting_type = 1 AND tag NOT IN (SELECT lang FROM languages) GROUP BY tag
"""


def broken_accepted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questions whose ``accepted_answer`` does not reference one of their own answers."""
    return quality.broken_accepted_links(Dataset(spark, data_dir).table("postings"))


BROKEN_ACCEPTED_LINKS_SQL = """
SELECT DISTINCT id AS question_id, accepted_answer,
       CASE WHEN accepted_answer IN (SELECT id FROM postings WHERE posting_type = 2)
                THEN 'other_thread'
            WHEN accepted_answer IN (SELECT id FROM postings) THEN 'not_an_answer'
            ELSE 'missing' END AS problem
FROM postings q
WHERE posting_type = 1 AND accepted_answer IS NOT NULL AND NOT EXISTS (
    FROM postings a WHERE a.posting_type = 2 AND a.id = q.accepted_answer AND a.parent_id = q.id)
"""
