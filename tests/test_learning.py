"""Tests that trained models beat their baselines on held-out rows without label leakage."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_close, rows, sql_rows
from tests.sites import answer, question
from threadlens import DEFAULT_LANGUAGES, StopRule
from threadlens.learning.folds import FOLD_EXPR, FoldModels
from threadlens.learning.mixture import fit_score_mixtures
from threadlens.learning.predictions import (
    predict_accepted,
    predict_answered,
    predict_high_score,
)
from threadlens.learning.thread_kinds import (
    ThreadKinds,
    cluster_threads,
    thread_measures,
)
from threadlens.queries import learning, sql
from threadlens.runtime import create_small_dataframe
from threadlens.sources.dataset import Dataset
from threadlens.sources.versions import VersionedDocument


def log_likelihood(scores, components):
    """Return the log-likelihood of scores under a geometric mixture of (weight, mean) pairs."""
    weights, means = np.array(components).T
    terms = (
        np.log(weights)
        + np.outer(scores, np.log(means / (1 + means)))
        - np.log1p(means)
    )
    return np.logaddexp.reduce(terms, axis=1).sum()


def within_cluster_sse(features, labels):
    clusters = (features[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_sse_over_restarts(features, k):
    rng = np.random.default_rng(0)
    distinct = np.unique(features, axis=0)
    sse_values = []
    for _ in range(25):
        centres = rng.choice(distinct, k, replace=False)
        for _ in range(25):
            labels = ((features[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array(
                [features[labels == label].mean(axis=0) for label in set(labels)]
            )
        sse_values.append(within_cluster_sse(features, labels))
    return min(sse_values)


def test_predicts_answer_probability_for_every_question(spark, site, small_site):
    actual = rows(learning.predict_question_answered(spark, site))
    labels_sql = f"""
        SELECT question_id, high_score IS NOT NULL
        FROM {sql.questions()} JOIN languages ON lang = tag"""
    assert [row[:2] for row in actual] == sql_rows(site, labels_sql)
    assert all(0 < row[3] < 1 for row in actual)
    fold_sizes = Counter(row[2] for row in actual)
    assert all(0.13 < fold_sizes[fold] / len(actual) < 0.27 for fold in range(5))
    if site == small_site:
        prior = statistics.fmean(row[1] for row in actual)
        loss = -statistics.fmean(
            math.log(p if answered else 1 - p) for _, answered, _, p in actual
        )
        assert statistics.fmean(row[3] for row in actual) == pytest.approx(
            prior, abs=0.01
        )
        assert loss < 0.98 * -(
            prior * math.log(prior) + (1 - prior) * math.log(1 - prior)
        )


def test_predicts_high_score_for_every_answered_question(spark, site, small_site):
    actual = rows(learning.predict_high_score(spark, site))
    labels_sql = f"SELECT question_id, high_score FROM {sql.select_question_points()}"
    assert [row[:2] for row in actual] == sql_rows(site, labels_sql)
    assert all(0 <= row[3] < math.inf for row in actual)
    if site == small_site:
        mse = statistics.fmean((row[3] - math.log1p(row[1])) ** 2 for row in actual)
        assert mse < 0.8 * statistics.pvariance([math.log1p(row[1]) for row in actual])


def test_acceptance_probabilities_sum_to_one_per_thread(spark, site, small_site):
    actual = rows(learning.predict_accepted_answer(spark, site))
    labels_sql = f"""
        SELECT question_id, answer_id,
               CASE WHEN bool_or(answer_id = accepted_answer) OVER thread
                    THEN answer_id = accepted_answer END
        FROM {sql.DISTINCT_ANSWERS_SQL} JOIN {sql.questions()} USING (question_id)
        WINDOW thread AS (PARTITION BY question_id) QUALIFY count(*) OVER thread > 1"""
    assert [row[:3] for row in actual] == sql_rows(site, labels_sql)
    threads = defaultdict(list)
    for key, _, _, fold, probability in actual:
        threads[key, fold].append(probability)
    assert all(
        min(probs) > 0 and sum(probs) == pytest.approx(1) for probs in threads.values()
    )
    if site == small_site:
        positives = [
            (p, len(threads[key, fold])) for key, _, label, fold, p in actual if label
        ]
        assert sum(-math.log(p) for p, _ in positives) < 0.8 * sum(
            math.log(n) for _, n in positives
        )


def test_out_of_fold_predictions_have_no_label_leakage(spark, table, output):
    rng = random.Random(0)
    questions = [question(key, "Java", rng.randrange(9)) for key in range(300)]
    answers = [answer(-1, row.id) for row in questions if rng.randrange(9) <= row.score]
    before = rows(
        predict_answered(table("postings", questions + answers), ["Java"], output)
    )
    features = table("postings", questions).selectExpr(
        "id AS question_id", "0 AS lang_index", "score AS question_score", FOLD_EXPR
    )
    saved_models = FoldModels.load(spark, f"{output}/models")
    predictions = features.select("question_id", saved_models.prediction())
    assert rows(predictions) == [(row[0], row[3]) for row in before]
    losses = VersionedDocument(spark, f"{output}/evaluation").read()
    assert losses["held_out_loss"] < losses["baseline_loss"]

    answers = [row for row in answers if before[row.parent_id][2] != 0]
    after = rows(
        predict_answered(table("postings", answers + questions), ["Java"], output)
    )
    for (_, _, fold, old), (_, _, _, new) in zip(before, after, strict=True):
        assert (old == new) == (fold == 0)


@pytest.mark.parametrize("threads", [1, 12])
def test_predictions_handle_few_identical_threads(table, output, threads):
    identical_threads = [
        row
        for key in range(threads)
        for row in (question(key, accepted=-1), answer(-1, key, 3), answer(-2, key, 3))
    ]
    postings = table("postings", identical_threads)
    probabilities = rows(predict_answered(postings, DEFAULT_LANGUAGES, output))
    assert all(0 < row[3] < 1 for row in probabilities)
    predicted_scores = rows(predict_high_score(postings, DEFAULT_LANGUAGES, output))
    assert all(0 <= row[3] < 2 for row in predicted_scores)
    totals = rows(
        predict_accepted(postings, output).groupBy("question_id").sum("probability")
    )
    assert_close(totals, [(key, 1.0) for key in range(threads)])


def test_thread_clustering_sse_is_close_to_best_restart(spark, site):
    actual = rows(learning.cluster_thread_features(spark, site))
    features_sql = f"""
        SELECT question_id, question_score, high_score, count(*)
        FROM {sql.questions()} JOIN {sql.DISTINCT_ANSWERS_SQL} USING (question_id) GROUP BY ALL"""
    assert [row[:4] for row in actual] == sql_rows(site, features_sql)
    assert len({row[1:] for row in actual}) == len({row[1:4] for row in actual})
    transformed = np.arcsinh([row[1:4] for row in actual])
    features = (transformed - transformed.mean(axis=0)) / transformed.std(axis=0)
    labels = np.array([row[4] for row in actual])
    assert set(labels) == set(range(8))
    assert within_cluster_sse(features, labels) <= 1.1 * best_sse_over_restarts(
        features, 8
    )


def test_saved_thread_model_reproduces_training_labels(spark, odd_site, output):
    postings = Dataset(spark, odd_site).table("postings")
    labelled = rows(cluster_threads(postings, output))
    saved_model = ThreadKinds.load(spark, f"{output}/model")
    assert rows(saved_model.label(thread_measures(postings))) == labelled
    assert (
        ThreadKinds.fit(thread_measures(postings).repartition(5), kinds=8)
        == saved_model
    )


def test_constant_features_produce_single_cluster(table, output):
    postings = [
        row for key in range(5) for row in (question(key, score=3), answer(9, key, 7))
    ]
    actual = cluster_threads(table("postings", postings), output)
    assert rows(actual) == [(key, 3, 7, 1, 0) for key in range(5)]


def test_mixtures_report_correct_log_likelihood(spark, site):
    scores = defaultdict(list)
    components = defaultdict(list)
    for lang, score in sql_rows(
        site, f"SELECT lang, y FROM {sql.select_question_points()}"
    ):
        scores[lang].append(score)
    actual = rows(learning.score_mixture_model(spark, site))
    assert [row[:2] for row in actual] == [
        (lang, n) for lang in sorted(scores) for n in range(3)
    ]
    for lang, _, weight, mean, _, _ in actual:
        components[lang].append((weight, mean))
    for lang, _, _, _, size, reported in actual:
        weights, means = zip(*components[lang])
        assert sum(weights) == pytest.approx(1) and list(means) == sorted(means)
        assert size == len(scores[lang])
        assert reported == pytest.approx(log_likelihood(scores[lang], components[lang]))
        baseline = log_likelihood(scores[lang], [(1, statistics.fmean(scores[lang]))])
        assert reported >= baseline - 0.001 * size


def test_mixture_fit_recovers_generating_distribution(spark):
    true_params = [(0.7, 0.8), (0.25, 20), (0.05, 3000)]
    rng = np.random.default_rng(0)
    scores = [
        int(score) - 1
        for weight, mean in true_params
        for score in rng.geometric(1 / (1 + mean), int(weight * 20_000))
    ]
    values = [(0, score) for score in scores] + [(1, 0)] * 50
    scores_df = create_small_dataframe(
        spark, values, "lang_index BIGINT, high_score BIGINT"
    )
    actual = rows(fit_score_mixtures(scores_df, ["Mixed", "Zero"]))
    assert actual[0][5] >= log_likelihood(scores, true_params)
    assert np.array([row[2:4] for row in actual[:3]]) == pytest.approx(
        np.array(true_params), rel=0.1
    )
    assert actual[3][5] == pytest.approx(0, abs=1e-6)


def test_fits_log_when_iteration_limit_is_reached(spark, small_site, caplog):
    scores = create_small_dataframe(
        spark, [(0, n * n) for n in range(99)], "lang_index LONG, high_score LONG"
    )
    fit_score_mixtures(scores, ["Go"], max_steps=2)
    assert "Go hit the limit of 2 steps" in caplog.text
    threads = thread_measures(Dataset(spark, small_site).table("postings"))
    ThreadKinds.fit(threads, kinds=2, stop=StopRule(eta=0, max_iter=1))
    assert "hit the limit of 1 iterations" in caplog.text
