"""Compare languages by how well their questions are answered.

Questions can be heavily skewed toward one language, so ranks and medians are computed from
counts per distinct score rather than from individual questions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from threadlens.operators.joins import lookup_join
from threadlens.operators.points import (
    collapse_duplicates,
    encode_language,
    language_scores,
    with_language_name,
    question_outcomes,
)
from threadlens.operators.ranking import (
    with_cumulative_sums,
    median_from_cumulative_sums,
    top_per_group,
)
from threadlens.operators.threads import THREAD_KEY, high_scores, select_answers
from threadlens.runtime import cut_lineage, materialise_to_parquet

_LANGUAGE = ("lang_index",)
_LANGUAGE_AND_SCORE = ("lang_index", "high_score")


def answer_profile(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return the answer rate and high score statistics for each language."""
    outcomes = question_outcomes(postings, languages).filter("lang_index IS NOT NULL")
    # Unanswered questions get the sentinel score -1 and weight 0, so they never affect the median.
    histogram = outcomes.groupBy(
        "lang_index", expr("coalesce(high_score, -1) AS score")
    ).agg(expr("count(*) AS asked"), expr("count(high_score) AS weight"))
    profiles = (
        with_cumulative_sums(histogram, _LANGUAGE, "score")
        .groupBy("lang_index")
        .agg(
            expr("sum(asked) AS n_questions"),
            expr("sum(weight) AS n_answered"),
            expr("100D * sum(weight) / sum(asked) AS answered_percent"),
            expr(
                "try_divide(sum(double(score) * weight), sum(weight)) AS mean_high_score"
            ),
            median_from_cumulative_sums("score").alias("median_high_score"),
            expr("max(score) FILTER (WHERE weight > 0) AS max_high_score"),
        )
    )
    all_languages = postings.sparkSession.range(0, len(languages), 1, 1).toDF(
        "lang_index"
    )
    all_profiles = all_languages.join(profiles, "lang_index", "left")
    return with_language_name(
        all_profiles.fillna(0, ["n_questions", "n_answered"]), languages
    )


def top_questions(
    postings: DataFrame, languages: Sequence[str], size: int = 10
) -> DataFrame:
    """Return the top ``size`` questions per language by high score, with their best answer ids.

    The best answer id is looked up only for the top questions, which keeps it out of the main pass.
    """
    scores = language_scores(postings, languages)
    top_df = cut_lineage(
        top_per_group(scores, _LANGUAGE, ["-high_score", "question_id"], size)
    )
    best_answer_expr = (
        "min_by(answer_id, struct(-bigint(answer_score), answer_id)) AS best_answer_id"
    )
    best_answers = (
        lookup_join(select_answers(postings), top_df, THREAD_KEY)
        .groupBy("lang_index", "place", "question_id", "high_score")
        .agg(expr(best_answer_expr))
    )
    return with_language_name(best_answers, languages)


def score_histogram(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Count high scores per language in buckets that start at 0, 1, 2, 4, 8 and so on."""
    bucket_expr = "if(high_score = 0, 0, shiftleft(1L, length(bin(high_score)) - 1))"
    cumulative_expr = (
        "sum(n_questions) OVER (PARTITION BY lang_index ORDER BY bucket_low)"
    )
    total_expr = "sum(n_questions) OVER (PARTITION BY lang_index)"
    buckets = (
        language_scores(postings, languages)
        .groupBy("lang_index", expr(f"{bucket_expr} AS bucket_low"))
        .agg(expr("count(*) AS n_questions"))
        .selectExpr(
            "*", f"100D * {cumulative_expr} / {total_expr} AS cumulative_percent"
        )
    )
    return with_language_name(buckets, languages)


def percentile_ranks(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Compute each answered question's rank and percentile by high score within its language."""
    scores = materialise_to_parquet(language_scores(postings, languages))
    ranks = with_cumulative_sums(
        collapse_duplicates(scores, _LANGUAGE_AND_SCORE), _LANGUAGE, "high_score"
    ).selectExpr(
        *_LANGUAGE_AND_SCORE,
        "total - through + 1 AS rank_in_lang",
        "100D * through / total AS percentile",
    )
    ranked_df = lookup_join(scores, cut_lineage(ranks), _LANGUAGE_AND_SCORE)
    return with_language_name(
        ranked_df.select(*scores.columns, "rank_in_lang", "percentile"), languages
    )


def score_correlation(postings: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations of question score and high score per language."""
    scores = encode_language(high_scores(postings), languages).filter(
        "lang_index IS NOT NULL"
    )
    score_counts = cut_lineage(
        collapse_duplicates(scores, ["lang_index", "question_score", "high_score"])
    )
    centred_df = score_counts
    for score_col in ("question_score", "high_score"):
        centred_df = centred_df.join(
            _centred_values_and_ranks(score_counts, score_col),
            ["lang_index", score_col],
        )

    def build_correlation_expr(suffix: str) -> str:
        x = f"question_score_{suffix}"
        y = f"high_score_{suffix}"
        has_variance = "min(question_score) < max(question_score) AND min(high_score) < max(high_score)"
        denominator = f"sqrt(sum(weight * {x} * {x}) * sum(weight * {y} * {y}))"
        return f"if({has_variance}, sum(weight * {x} * {y}) / {denominator}, NULL)"

    correlations = centred_df.groupBy("lang_index").agg(
        expr("sum(weight) AS n_questions"),
        expr(f"{build_correlation_expr('value')} AS pearson"),
        expr(f"{build_correlation_expr('rank')} AS spearman"),
    )
    return with_language_name(correlations, languages)


def _centred_values_and_ranks(score_counts: DataFrame, score_col: str) -> DataFrame:
    """Mean-centre each distinct score and its average rank within each language."""
    histogram = score_counts.groupBy("lang_index", score_col).agg(
        expr("sum(weight) AS weight")
    )
    return with_cumulative_sums(
        histogram, _LANGUAGE, score_col, mass=f"double({score_col}) * weight"
    ).selectExpr(
        "lang_index",
        score_col,
        f"{score_col} - mass_total / total AS {score_col}_value",
        f"through - (weight + total) / 2 AS {score_col}_rank",
    )


def derive_vocabulary(
    postings: DataFrame, current_vocabulary: Sequence[str], size: int = 15
) -> DataFrame:
    """Return the tags with the most answered questions, each with its current vocabulary index."""
    grouped_by_tag = high_scores(postings).groupBy("tag")
    tag_counts = cut_lineage(grouped_by_tag.agg(expr("count(*) AS n_questions")))
    total_answered = tag_counts.selectExpr("sum(n_questions)").scalar()
    top_tags = (
        tag_counts.filter("tag != ''").orderBy(desc("n_questions"), "tag").limit(size)
    )
    rank_window = "OVER (ORDER BY n_questions DESC, tag)"
    return encode_language(
        top_tags.withColumn("answered", total_answered), current_vocabulary
    ).selectExpr(
        f"row_number() {rank_window} - 1 AS new_index",
        "tag",
        "n_questions",
        f"100D * sum(n_questions) {rank_window} / answered AS covered_percent",
        "lang_index AS old_index",
    )
