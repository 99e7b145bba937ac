"""Run data quality checks on an export and account for the rows that never become points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, lit

from threadlens.errors import DataQualityError
from threadlens.functions.languages import suggested_language
from threadlens.operators.joins import (
    find_hot_keys,
    repartition_and_group,
    hot_key_condition,
    lookup_join,
    salted_join,
    estimate_num_tasks,
)
from threadlens.operators.parsing import POSTING_COLUMNS, classify_lines
from threadlens.operators.points import encode_language
from threadlens.operators.threads import (
    IS_ANSWER,
    IS_PARENTLESS_ANSWER,
    IS_QUESTION,
    THREAD_ID,
    answered_ids,
    select_answers,
    select_questions,
)
from threadlens.runtime import cut_lineage

# Each check has a name, whether it fails a strict run, and SQL expressions over the output of
# ``_counts_per_id`` for the number of failing rows and their lowest id.
_CHECKS = (
    ("answer_without_parent", True, "parentless", "key"),
    ("answered_without_tag", True, "if(answers > 0, untagged, 0)", "key"),
    ("answered_unknown_tag", True, "if(answers > 0, mistagged, 0)", "key"),
    ("orphan_answer", False, "if(questions = 0, answers, 0)", "lowest_answer"),
    ("unanswered_question", False, "if(answers = 0, questions, 0)", "key"),
    ("other_type", False, "others", "key"),
    ("repeated_id", False, "if(own_rows > 1, own_rows, 0)", "key"),
)

# Role codes for a row keyed by its own id, plus _CHILD for an answer keyed by its parent id.
_TAGGED, _UNTAGGED, _MISTAGGED, _ANSWER, _PARENTLESS, _OTHER, _CHILD = range(7)

_COUNTED_ROLES = {
    "own_rows": f"role != {_CHILD}",
    "questions": f"role IN ({_TAGGED}, {_UNTAGGED}, {_MISTAGGED})",
    "untagged": f"role = {_UNTAGGED}",
    "mistagged": f"role = {_MISTAGGED}",
    "parentless": f"role = {_PARENTLESS}",
    "others": f"role = {_OTHER}",
    "answers": f"role = {_CHILD}",
}


def line_accounting(lines: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Count each dump file's lines by ``fate``: usable, or the reason they are dropped.

    Threads span files, so lines are first aggregated to counts per thread, file and role. Those
    counts then determine whether a thread has both a question and an answer.
    """
    line_status_expr = f"""
        CASE WHEN reason IS NOT NULL THEN 'malformed'
             WHEN {IS_PARENTLESS_ANSWER} THEN 'answer_without_parent'
             WHEN {IS_ANSWER} THEN 'matched_answer'
             WHEN NOT {IS_QUESTION} THEN 'other_type'
             WHEN lang_index IS NULL THEN 'question_without_language'
             ELSE 'usable_question' END"""
    # Lines without a thread do not need to be co-located, so partition them by file.
    thread_window = (
        "OVER (PARTITION BY question_id, if(question_id IS NULL, dump_file, NULL))"
    )
    final_status_expr = f"""
        CASE WHEN question_id IS NULL THEN fate
             WHEN every(fate = 'matched_answer') {thread_window} THEN 'orphan_answer'
             WHEN every(fate != 'matched_answer') {thread_window} THEN 'unanswered_question'
             ELSE fate END"""
    return (
        encode_language(classify_lines(lines), languages)
        .groupBy(
            "dump_file",
            expr(f"if(reason IS NULL, {THREAD_ID}, NULL) AS question_id"),
            expr(f"{line_status_expr} AS fate"),
        )
        .agg(expr("count(*) AS n_lines"))
        .selectExpr("dump_file", f"{final_status_expr} AS fate", "n_lines")
        .groupBy("dump_file", "fate")
        .agg(expr("sum(n_lines) AS n_lines"))
    )


def _assign_roles(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Emit each row's ``role`` keyed by id, plus a ``child`` row per answer keyed by parent id."""
    own_flags_expr = (
        f"if({IS_ANSWER} AND parent_id IS NOT NULL, array(true, false), array(true))"
    )
    role_expr = f"""
        CASE WHEN NOT own THEN {_CHILD}
             WHEN {IS_QUESTION} AND tag IS NULL THEN {_UNTAGGED}
             WHEN {IS_QUESTION} THEN if(lang_index IS NULL, {_MISTAGGED}, {_TAGGED})
             WHEN {IS_PARENTLESS_ANSWER} THEN {_PARENTLESS}
             WHEN NOT {IS_ANSWER} THEN {_OTHER}
             ELSE {_ANSWER} END"""
    return (
        encode_language(postings, languages)
        .selectExpr("*", f"explode({own_flags_expr}) AS own")
        .selectExpr("if(own, id, parent_id)", role_expr, "if(own, NULL, id)")
        .toDF("key", "role", "child")
    )


def _counts_per_id(roles: DataFrame, is_hot: str, tasks: int) -> DataFrame:
    """Count each id's own rows and the answers that reference it, in a single shuffle.

    Ids are nearly unique, so rows are repartitioned into ``tasks`` partitions before aggregating.
    Ids matching ``is_hot`` are salted and produce several rows of partial counts.
    """
    salt_expr = f"if({is_hot}, pmod(xxhash64(child), {tasks}), 0)"
    return (
        roles.withColumn("part", expr(salt_expr))
        .repartition(tasks, "key", "part")
        .groupBy("key", "part")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNTED_ROLES.items()
            ),
            expr("min(child) AS lowest_answer"),
        )
    )


def validate_postings(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return one row per check with its ``fatal`` flag, failing row count and lowest failing id."""
    roles = _assign_roles(postings, languages)
    is_hot = hot_key_condition(["key"], find_hot_keys(roles, ["key"]))

    # Hot ids are checked after their partial counts are merged, and all others during that merge.
    agg_exprs = [f"sum({name}) AS {name}" for name in _COUNTED_ROLES]
    agg_exprs += [f"min({name}) AS {name}" for name in ("key", "lowest_answer")]
    result_exprs = []
    for name, fatal, count_expr, id_col in _CHECKS:
        failing_id_expr = f"if({count_expr} > 0, {id_col}, NULL)"
        agg_exprs += [
            f"sum({count_expr}) AS {name}_rows",
            f"min({failing_id_expr}) AS {name}_id",
        ]
        result_exprs.append(
            f"struct('{name}' AS check_name, {fatal} AS fatal,"
            f" coalesce(sum(if(hot_key IS NULL, {name}_rows, {count_expr})), 0) AS n_rows,"
            f" min(if(hot_key IS NULL, {name}_id, {failing_id_expr})) AS lowest_id)"
        )
    return (
        _counts_per_id(roles, is_hot, estimate_num_tasks(postings))
        .groupBy(expr(f"if({is_hot}, key, NULL) AS hot_key"))
        .agg(*map(expr, agg_exprs))
        .selectExpr(f"array({', '.join(result_exprs)}) AS verdicts")
        .selectExpr("inline(verdicts)")
    )


def require_valid_postings(postings: DataFrame, languages: Sequence[str]) -> None:
    """Raise ``DataQualityError`` if any fatal check in ``validate_postings`` fails."""
    failed_checks = (
        validate_postings(postings, languages).filter("fatal AND n_rows > 0").collect()
    )
    if failed_checks:
        messages = (
            f"{name}: {n_rows} rows from id {lowest_id}"
            for name, _, n_rows, lowest_id in failed_checks
        )
        raise DataQualityError("; ".join(messages))


def repeated_ids(postings: DataFrame) -> DataFrame:
    """Return the duplicate ids and the columns, if any, in which their rows differ.

    A first pass over the ids alone finds the few duplicates, so only their rows are compared.
    """
    duplicate_ids = cut_lineage(
        postings.groupBy("id").count().filter("count > 1").select("id")
    )
    diff_exprs = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in POSTING_COLUMNS
        if name != "id"
    )
    return (
        lookup_join(postings, duplicate_ids, ["id"], "left_semi")
        .groupBy(*POSTING_COLUMNS)
        .agg(expr("count(*) AS copies"))
        .groupBy("id")
        .agg(
            expr("sum(copies) AS n_rows"),
            expr("count(*) AS n_versions"),
            expr(f"concat_ws(',', {diff_exprs}) AS differing"),
        )
    )


def orphan_answers(postings: DataFrame) -> DataFrame:
    """Return the answers that have no parent question, each with its ``reason``."""
    answers = postings.filter(IS_ANSWER).selectExpr(
        "id AS answer_id", "parent_id", "score"
    )
    parents = postings.groupBy(expr("id AS parent_id")).agg(
        expr(f"any({IS_QUESTION}) AS is_question")
    )
    reason_expr = """
        CASE WHEN parent_id IS NULL THEN 'no_parent'
             WHEN is_question IS NULL THEN 'parent_missing'
             ELSE 'parent_not_question' END"""
    return (
        salted_join(
            answers,
            parents,
            ["parent_id"],
            "left",
            find_hot_keys(answers, ["parent_id"]),
        )
        .filter("is_question IS NOT TRUE")
        .selectExpr(*answers.columns, f"{reason_expr} AS reason")
    )


def unknown_tags(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """The question tags outside the vocabulary, what they cost, and the language they may mean."""
    unknown_tags_df = (
        encode_language(select_questions(postings), languages)
        .filter("tag IS NOT NULL AND lang_index IS NULL")
        .select("question_id", "tag")
        .distinct()
    )
    answered_df = answered_ids(postings).selectExpr("question_id", "true AS answered")
    return (
        unknown_tags_df.join(answered_df, "question_id", "left")
        .groupBy("tag")
        .agg(expr("count(*) AS n_questions"), expr("count(answered) AS n_answered"))
        .withColumn("suggested_lang", suggested_language("tag", languages))
    )


def broken_accepted_links(postings: DataFrame) -> DataFrame:
    """Return accepted answer ids that do not answer their question, each with its ``problem``."""
    join_key = ["accepted_answer"]
    tasks = estimate_num_tasks(postings)
    links = select_questions(postings).select("question_id", *join_key).dropna()
    valid_links = select_answers(postings).selectExpr(
        "question_id", "answer_id AS accepted_answer"
    )
    flagged_links = links.withColumn("sound", lit(False)).union(
        valid_links.withColumn("sound", lit(True))
    )
    posting_ids = postings.selectExpr(
        "id AS accepted_answer", f"{IS_ANSWER} AS is_answer"
    )
    broken_links = _any_flag_per_key(flagged_links, "sound", tasks).filter("NOT sound")
    targets = _any_flag_per_key(posting_ids, "is_answer", tasks)
    problem_expr = """
        CASE WHEN is_answer THEN 'other_thread'
             WHEN NOT is_answer THEN 'not_an_answer'
             ELSE 'missing' END"""
    joined_df = salted_join(
        broken_links,
        targets,
        join_key,
        "left",
        find_hot_keys(links, join_key),
        tasks=tasks,
    )
    return joined_df.selectExpr(*links.columns, f"{problem_expr} AS problem")


def _any_flag_per_key(df: DataFrame, flag_col: str, tasks: int) -> DataFrame:
    """Group by all other columns and return whether ``flag_col`` is true for any row per group."""
    keys = df.drop(flag_col).columns
    any_flag = bool_or(flag_col).alias(flag_col)
    return repartition_and_group(
        df, keys, tasks, lambda subset_df: subset_df.groupBy(*keys).agg(any_flag)
    )
