"""Nest the question-answer pairs of each thread into pages of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadlens.errors import SettingsError
from threadlens.operators.joins import hot_key_condition, salted_join
from threadlens.operators.ranking import running_total
from threadlens.operators.threads import (
    THREAD_KEY,
    find_hot_threads,
    select_answers,
    select_questions,
)

_PAIR_FIELDS = ("answer_id", "answer_score", "question_score", "tag")
_PAIR_ORDER = ", ".join(_PAIR_FIELDS)
_PAGES_PER_BUNDLE = 32


def thread_pages(postings: DataFrame, page_size: int = 500) -> DataFrame:
    """Return one row per question and ``page``, with sorted ``pairs`` and the thread's pair count.

    Regular threads are joined, numbered and nested in a single shuffle. Hot threads take a more
    expensive salted path, so that no task holds more than a slice of one.
    """
    if page_size <= 0:
        raise SettingsError(f"page size must be positive, got {page_size}")
    join_sides = select_questions(postings), select_answers(postings)
    hot_questions, hot_answers = find_hot_threads(postings)
    is_hot = hot_key_condition(THREAD_KEY, hot_questions | hot_answers)

    questions, answers = (side.filter(f"NOT {is_hot}") for side in join_sides)
    pages = _paginate_regular_threads(
        questions.join(answers.hint("merge"), "question_id"), page_size
    )
    if hot_questions or hot_answers:
        questions, answers = (
            side.filter(is_hot)
            .groupBy(*side.columns)
            .agg(expr(f"count(*) AS {count_col}"))
            for side, count_col in zip(join_sides, ("question_copies", "answer_copies"))
        )
        pairs = salted_join(
            answers, questions, THREAD_KEY, "inner", hot_answers, hot_questions
        )
        pairs = pairs.selectExpr("*", "question_copies * answer_copies AS copies")
        pages = pages.unionByName(_paginate_hot_threads(pairs, page_size))
    return pages.selectExpr(
        "question_id", "int(page) AS page", "pairs", "total AS thread_pairs"
    )


def _paginate_regular_threads(pairs: DataFrame, page_size: int) -> DataFrame:
    row_number_expr = (
        f"row_number() OVER (PARTITION BY question_id ORDER BY {_PAIR_ORDER})"
    )
    return (
        pairs.selectExpr(
            "*",
            f"({row_number_expr} - 1) div {page_size} AS page",
            "count(*) OVER (PARTITION BY question_id) AS total",
        )
        .groupBy("question_id", "page", "total")
        .agg(expr(f"sort_array(collect_list(struct({_PAIR_ORDER}))) AS pairs"))
    )


def _paginate_hot_threads(pairs: DataFrame, page_size: int) -> DataFrame:
    """Paginate deduplicated pairs that each represent ``copies`` rows.

    A pair is shuffled once per bundle of pages that it overlaps, and expanded only afterwards.
    ``start`` and ``stop`` bound its positions in the thread, and are clipped at each split.
    """

    def split_ranges(ranges: DataFrame, bucket_col: str, bucket_size: int) -> DataFrame:
        bucket_expr = f"explode(sequence(start div {bucket_size}, (stop - 1) div {bucket_size})) AS {bucket_col}"
        return ranges.selectExpr("*", bucket_expr).withColumns(
            {
                "start": expr(f"greatest(start, {bucket_col} * {bucket_size})"),
                "stop": expr(f"least(stop, ({bucket_col} + 1) * {bucket_size})"),
            }
        )

    pair_ranges = running_total(pairs, THREAD_KEY, _PAIR_FIELDS, "copies").selectExpr(
        "*", "through - copies AS start", "through AS stop"
    )
    bundled_df = split_ranges(pair_ranges, "bundle", page_size * _PAGES_PER_BUNDLE)
    repeat_expr = f"array_repeat(struct({_PAIR_ORDER}), int(stop - start))"
    return (
        split_ranges(bundled_df.repartition("question_id", "bundle"), "page", page_size)
        .groupBy("question_id", "bundle", "page", "total")
        .agg(expr(f"sort_array(flatten(collect_list({repeat_expr}))) AS pairs"))
        .drop("bundle")
    )


def high_scores_of_pages(pages: DataFrame) -> DataFrame:
    """Return the minimum ``tag`` and the ``high_score`` per question from paginated threads."""
    return pages.groupBy("question_id").agg(
        expr("min(struct(sort_array(pairs.tag)[0] AS tag)).tag AS tag"),
        expr("greatest(max(array_max(pairs.answer_score)), 0L) AS high_score"),
    )
