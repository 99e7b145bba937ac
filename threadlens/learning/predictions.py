"""Predict whether a question is answered, its highest answer score, and its accepted answer.

Each job writes ``models``, ``predictions`` and ``evaluation`` to its output directory and
returns the stored predictions. The evaluation compares the held-out loss with a baseline loss.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from threadlens.functions.scalars import signed_log
from threadlens.learning.folds import FOLD_EXPR, FoldModels, fit_folds
from threadlens.operators.joins import HotKeys, find_hot_keys, salted_join
from threadlens.operators.points import encode_language
from threadlens.operators.threads import (
    THREAD_KEY,
    answered_ids,
    distinct_answers,
    distinct_questions,
    thread_sizes,
)
from threadlens.runtime import cached
from threadlens.sources.versions import VersionedDocument, VersionedTable

log = logging.getLogger(__name__)

_QUESTION_SCORE_FEATURES = (
    signed_log("question_score"),
    signed_log("least(question_score, 0)"),
    "int(question_score > 0)",
)
_THREAD_SIZE_FEATURES = (
    "ln(n_answers)",
    f"ln(n_answers) * {signed_log('question_score')}",
)
_ANSWER_FEATURES = (
    "int(answer_score = best_score)",
    f"{signed_log('best_score')} - {signed_log('answer_score')}",
    "ln(1D + best_score - answer_score)",
    "int(is_first)",
    "int(is_last)",
    "ln(n_answers)",
)


def _questions_with_language(
    postings: DataFrame, languages: Sequence[str]
) -> DataFrame:
    encoded = encode_language(distinct_questions(postings), languages)
    return encoded.filter("lang_index IS NOT NULL").selectExpr(
        "question_id", "lang_index", "question_score", FOLD_EXPR
    )


def _question_features(languages: Sequence[str]) -> list[str]:
    one_hot = (f"int(lang_index = {index})" for index in range(len(languages)))
    return [*one_hot, *_QUESTION_SCORE_FEATURES]


def predict_answered(
    postings: DataFrame, languages: Sequence[str], output_dir: str
) -> DataFrame:
    """Predict the probability that a question is answered from its language and score."""
    answered = answered_ids(postings).selectExpr("question_id", "true AS answered")
    joined = _questions_with_language(postings, languages).join(
        answered, "question_id", "left"
    )
    with cached(joined.fillna(False)) as examples:
        features = _question_features(languages)
        input_cols = ["lang_index", "question_score"]
        models = fit_folds(examples, input_cols, features, "answered", "binomial")
        probability = models.prediction().alias("probability")
        base_rate = "avg(int(answered))"
        return _publish(
            output_dir,
            models,
            examples.select("question_id", "answered", "fold", probability),
            loss="-avg(ln(if(answered, probability, 1 - probability)))",
            baseline=f"coalesce(-{base_rate} * ln({base_rate}) - (1 - {base_rate}) * ln(1 - {base_rate}), 0)",
        )


def predict_high_score(
    postings: DataFrame, languages: Sequence[str], output_dir: str
) -> DataFrame:
    """Predict ``ln(1 + high_score)`` from language, question score and number of answers."""
    questions = _questions_with_language(postings, languages)
    with cached(questions.join(thread_sizes(postings), "question_id")) as examples:
        features = [*_question_features(languages), *_THREAD_SIZE_FEATURES]
        input_cols = ["lang_index", "question_score", "n_answers"]
        models = fit_folds(
            examples, input_cols, features, "log1p(high_score)", "gaussian"
        )
        predicted = greatest(models.prediction(), lit(0.0)).alias("predicted")
        return _publish(
            output_dir,
            models,
            examples.select("question_id", "high_score", "fold", predicted),
            loss="avg(pow(predicted - log1p(high_score), 2))",
            baseline="var_pop(log1p(high_score))",
        )


def predict_accepted(postings: DataFrame, output_dir: str) -> DataFrame:
    """Predict the acceptance probability of each answer in threads with multiple answers.

    ``accepted`` is null in threads with no accepted answer. Those threads are excluded from
    training, and their probabilities serve as suggestions.
    """
    with cached(distinct_answers(postings)) as answers:
        hot_keys = find_hot_keys(answers, THREAD_KEY)
        with cached(
            _build_answer_examples(distinct_questions(postings), answers, hot_keys)
        ) as examples:
            input_cols = [
                "answer_score",
                "best_score",
                "n_answers",
                "is_first",
                "is_last",
            ]
            labelled = examples.filter("accepted IS NOT NULL")
            models = fit_folds(
                labelled, input_cols, _ANSWER_FEATURES, "accepted", "binomial"
            )
            return _publish(
                output_dir,
                models,
                _normalise_within_threads(examples, models, hot_keys),
                loss="-avg(ln(probability)) FILTER (WHERE accepted)",
                baseline="avg(ln(n_answers)) FILTER (WHERE accepted)",
            )


def _build_answer_examples(
    questions: DataFrame, answers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return answers from multi-answer threads with their labels and within-thread features."""
    threads = _multi_answer_threads(questions, answers)
    return salted_join(answers, threads, THREAD_KEY, "inner", hot_keys).selectExpr(
        *answers.columns,
        "answer_id = accepted_id AS accepted",
        "best_score",
        "n_answers",
        "answer_id = first_id AS is_first",
        "answer_id = last_id AS is_last",
        FOLD_EXPR,
    )


def _normalise_within_threads(
    examples: DataFrame, models: FoldModels, hot_keys: HotKeys
) -> DataFrame:
    """Normalise predictions to sum to 1 per thread, since answers are scored independently."""
    output_cols = ["question_id", "answer_id", "accepted", "fold", "n_answers"]
    scored = examples.select(*output_cols, models.prediction().alias("rating"))
    totals = scored.groupBy("question_id").agg(expr("sum(rating) AS total"))
    joined = salted_join(scored, totals, THREAD_KEY, "inner", hot_keys)
    return joined.selectExpr(*output_cols, "rating / total AS probability")


def _multi_answer_threads(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Summarise multi-answer threads. ``accepted_id`` is null unless that answer is in the thread."""
    thread_stats = answers.groupBy("question_id").agg(
        expr("count(*) AS n_answers"),
        expr("max(answer_score) AS best_score"),
        expr("min(answer_id) AS first_id"),
        expr("max(answer_id) AS last_id"),
    )
    answer_lookup = answers.selectExpr(
        "question_id", "answer_id AS accepted_answer", "answer_id AS accepted_id"
    )
    return (
        questions.join(thread_stats.filter("n_answers > 1"), "question_id")
        .join(answer_lookup, ["question_id", "accepted_answer"], "left")
        .select(*thread_stats.columns, "accepted_id")
    )


def _publish(
    output_dir: str,
    models: FoldModels,
    predictions: DataFrame,
    loss: str,
    baseline: str,
) -> DataFrame:
    """Write the models and predictions, then the ``loss`` and ``baseline`` SQL aggregates."""
    spark = predictions.sparkSession
    models.save(spark, f"{output_dir}/models")
    stored = VersionedTable(spark, f"{output_dir}/predictions").write(predictions)
    losses = stored.selectExpr(
        f"{loss} AS held_out_loss", f"{baseline} AS baseline_loss"
    ).first()
    VersionedDocument(spark, f"{output_dir}/evaluation").write(losses.asDict())
    log.info("held-out loss %s against a baseline of %s", *losses)
    return stored
