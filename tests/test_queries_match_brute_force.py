"""Check reports and fits on the edge-case dataset against plain Python reference results."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from tests import brute_force, sites
from tests.compare import assert_close, rows, read_centres
from threadlens import DEFAULT_LANGUAGES, LanguageAxis
from threadlens.operators.evaluation import compare_clusterings
from threadlens.operators.quality import line_accounting
from threadlens.queries import evaluation, feed, fits, languages, quality, threads
from threadlens.runtime import create_small_dataframe


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def nulls_first(values):
    return [(value is not None, value) for value in values]


POSTINGS = sites.edge_case_postings()
POINT_COORDINATES = [point[1:] for point in sites.edge_case_points()]
QUESTION_ROWS = [row for row in POSTINGS if row.posting_type == 1]
ANSWER_ROWS = [row for row in POSTINGS if row.posting_type == 2]

# Deduplicate questions by id, keeping the first row by (tag, score, accepted_answer), nulls first.
QUESTIONS = {
    key: min(
        group, key=lambda row: nulls_first([row.tag, row.score, row.accepted_answer])
    )
    for key, group in group_by_key((row.id, row) for row in QUESTION_ROWS).items()
}

# For each answered question, map its answer ids to their highest scores.
ANSWERS = {
    key: {row.id: row.score for row in sorted(group, key=lambda row: row.score)}
    for key, group in group_by_key((row.parent_id, row) for row in ANSWER_ROWS).items()
    if key in QUESTIONS
}
HIGH_SCORES = {key: max(0, *scores.values()) for key, scores in ANSWERS.items()}
BY_TAG = group_by_key((QUESTIONS[key].tag, key) for key in ANSWERS)
BY_LANGUAGE = {tag: keys for tag, keys in BY_TAG.items() if tag in DEFAULT_LANGUAGES}


def rank_by_score(scores):
    return sorted(scores, key=lambda key: (-scores[key], key))


def mean_and_median(scores):
    return (
        (statistics.fmean(scores), int(statistics.median(scores)))
        if scores
        else (None, None)
    )


def question_coordinates(spread=50_000):
    return list(
        brute_force.question_points(POSTINGS, LanguageAxis(spread=spread)).values()
    )


@pytest.fixture
def check(spark, odd_site):
    def assert_query_matches(query, expected):
        actual = rows(query(spark, odd_site))
        assert actual
        assert_close(sorted(actual, key=nulls_first), sorted(expected, key=nulls_first))

    return assert_query_matches


@pytest.fixture
def tiers(odd_site):
    return read_centres(odd_site, "tiers")


def test_line_accounting_assigns_first_matching_category(table):
    # Synthetic dump lines.
    cases = [
        ("a", "3,1,,,x", "malformed"),
        ("a", "3,9,,2,0,Go", "other_type"),
        ("a", "1,+01,,,0,Go", "usable_question"),
        ("a", "1,1,,,0,Go", "usable_question"),
        ("a", "1,1,,,0,go", "question_without_language"),
        ("a", "1,2,,,0", "unanswered_question"),
        ("b", "1,1,,,0", "question_without_language"),
        ("b", "2,5,,001,0", "matched_answer"),
        ("b", "2,6,,2,", "malformed"),
        ("b", "2,7,,9,0", "orphan_answer"),
        ("b", "2,8,,,0", "answer_without_parent"),
    ]
    lines = table(
        "posting_lines", [(n, file, line) for n, (file, line, _) in enumerate(cases)]
    )
    expected = Counter((file, category) for file, _, category in cases)
    assert rows(line_accounting(lines, ["Go"])) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_repeated_posting_ids(check):
    def differing_columns(group):
        columns = zip(sites.Posting._fields, zip(*group))
        return ",".join(name for name, values in columns if len(set(values)) > 1)

    by_id = group_by_key((row.id, row) for row in POSTINGS).items()
    expected = [
        (key, len(group), len(set(group)), differing_columns(group))
        for key, group in by_id
        if group[1:]
    ]
    check(quality.repeated_posting_ids, expected)


def test_orphan_answers(check):
    reasons = {None: "no_parent"} | {row.id: "parent_not_question" for row in POSTINGS}
    expected = [
        (row.id, row.parent_id, row.score, reasons.get(row.parent_id, "parent_missing"))
        for row in ANSWER_ROWS
        if row.parent_id not in QUESTIONS
    ]
    check(quality.orphan_answers, expected)


def test_unknown_tags(check):
    suggestions = {"java": "Java", " Java\t": "Java"}
    expected = [
        (tag, len(set(keys)), len(set(keys) & set(ANSWERS)), suggestions.get(tag))
        for tag, keys in group_by_key(
            (row.tag, row.id) for row in QUESTION_ROWS
        ).items()
        if tag not in (None, *DEFAULT_LANGUAGES)
    ]
    check(quality.unknown_tags, expected)


def test_broken_accepted_links(check):
    problems = {row.id: "not_an_answer" for row in POSTINGS}
    problems |= {row.id: "other_thread" for row in ANSWER_ROWS}
    expected = {
        (row.id, row.accepted_answer, problems.get(row.accepted_answer, "missing"))
        for row in QUESTION_ROWS
        if row.accepted_answer not in (None, *ANSWERS.get(row.id, ()))
    }
    check(quality.broken_accepted_links, expected)


def test_unanswered_questions(check):
    expected = [
        (key, row.tag, row.score)
        for key, row in QUESTIONS.items()
        if key not in ANSWERS
    ]
    check(threads.unanswered_questions, expected)


def test_accepted_versus_best(check):
    accepted = group_by_key(
        (
            lang,
            (len(ANSWERS[key]), max(ANSWERS[key].values()) - ANSWERS[key][accepted_id]),
        )
        for lang, keys in BY_LANGUAGE.items()
        for key in keys
        if (accepted_id := QUESTIONS[key].accepted_answer) in ANSWERS[key]
    )
    expected = []
    for lang, group in accepted.items():
        sizes, gaps = zip(*group)
        multi_answer = len(group) - sizes.count(1)
        outscored = len(group) - gaps.count(0)
        expected.append(
            (lang, len(group), multi_answer, outscored, statistics.fmean(gaps))
        )
    check(threads.accepted_versus_best, expected)


def test_thread_size_profile(check):
    by_size = group_by_key(
        (len(ANSWERS[key]), score) for key, score in HIGH_SCORES.items()
    )
    expected = [
        (size, len(scores), *mean_and_median(scores))
        for size, scores in by_size.items()
    ]
    check(
        threads.thread_size_profile,
        [*expected, (0, len(QUESTIONS) - len(ANSWERS), None, None)],
    )


def test_top_answers_per_question(check):
    expected = [
        (key, rank, answer_id, scores[answer_id], len(scores))
        for key, scores in ANSWERS.items()
        for rank, answer_id in enumerate(rank_by_score(scores)[:3], start=1)
    ]
    check(threads.top_answers_per_question, expected)


def test_language_answer_profile(check):
    expected = []
    for lang in DEFAULT_LANGUAGES:
        num_questions = sum(row.tag == lang for row in QUESTIONS.values())
        scores = [HIGH_SCORES[key] for key in BY_LANGUAGE.get(lang, [])]
        answered_pct = 100 * len(scores) / num_questions if num_questions else None
        max_score = max(scores, default=None)
        expected.append(
            (
                lang,
                num_questions,
                len(scores),
                answered_pct,
                *mean_and_median(scores),
                max_score,
            )
        )
    check(languages.language_answer_profile, expected)


def test_top_questions_per_language(check):
    expected = [
        (lang, rank, key, HIGH_SCORES[key], rank_by_score(ANSWERS[key])[0])
        for lang, keys in BY_LANGUAGE.items()
        for rank, key in enumerate(
            [key for key in rank_by_score(HIGH_SCORES) if key in keys][:10], 1
        )
    ]
    check(languages.top_questions_per_language, expected)


def test_high_score_histogram(check):
    expected = []
    for lang, keys in BY_LANGUAGE.items():
        buckets = Counter(
            sorted((1 << HIGH_SCORES[key].bit_length()) // 2 for key in keys)
        )
        for (lower_bound, size), cumulative in zip(
            buckets.items(), accumulate(buckets.values())
        ):
            expected.append((lang, lower_bound, size, 100 * cumulative / len(keys)))
    check(languages.high_score_histogram, expected)


def test_high_score_percentile_rank(check):
    expected = []
    for lang, keys in BY_LANGUAGE.items():
        for key in keys:
            num_higher = sum(HIGH_SCORES[other] > HIGH_SCORES[key] for other in keys)
            expected.append(
                (
                    key,
                    lang,
                    HIGH_SCORES[key],
                    num_higher + 1,
                    100 - 100 * num_higher / len(keys),
                )
            )
    check(languages.high_score_percentile_rank, expected)


def test_question_answer_score_correlation(check):
    expected = []
    for lang, keys in BY_LANGUAGE.items():
        series = [QUESTIONS[key].score for key in keys], [
            HIGH_SCORES[key] for key in keys
        ]
        correlations = [None, None]
        if all(len(set(scores)) > 1 for scores in series):
            correlations = [
                statistics.correlation(*series, method=method)
                for method in ("linear", "ranked")
            ]
        expected.append((lang, len(keys), *correlations))
    check(languages.question_answer_score_correlation, expected)


def test_derive_vocabulary(check):
    counts = {tag: len(keys) for tag, keys in BY_TAG.items() if tag}
    top_tags = rank_by_score(counts)[:15]
    default_indices = dict(zip(DEFAULT_LANGUAGES, range(15)))
    expected = [
        (
            index,
            tag,
            counts[tag],
            100 * cumulative / len(ANSWERS),
            default_indices.get(tag),
        )
        for index, (tag, cumulative) in enumerate(
            zip(top_tags, accumulate(map(counts.get, top_tags)))
        )
    ]
    check(languages.derive_vocabulary, expected)


def test_cluster_compactness(check, tiers):
    clusters = brute_force.clusters(POINT_COORDINATES, tiers)
    distances = {
        key: [math.dist(point, tiers[key]) for point in members]
        for key, members in clusters.items()
    }
    mean_dist = {key: statistics.fmean(values) for key, values in distances.items()}
    expected = []
    for key, members in clusters.items():
        others = set(clusters) - {key}
        overlap = max(
            (mean_dist[key] + mean_dist[b]) / math.dist(tiers[key], tiers[b])
            for b in others
        )
        scores = [y for _, y in members]
        inertia = float(brute_force.inertia(members, tiers))
        metrics = (inertia, mean_dist[key], max(distances[key]), overlap)
        expected.append((key, len(members), min(scores), max(scores), *metrics))
    check(evaluation.cluster_compactness, expected)


def test_compare_clusterings(check, odd_site):
    names = [*(f"restart_{number}" for number in range(1, 6)), "tiers"]
    centre_sets = {name: read_centres(odd_site, name) for name in names}
    labels = {
        name: [
            brute_force.nearest(point, centre_sets[name]) for point in POINT_COORDINATES
        ]
        for name in names
    }
    contingency_tables = {
        pair: Counter(zip(*map(labels.get, pair))) for pair in combinations(names, 2)
    }
    expected = [
        (*pair, len(cells), brute_force.adjusted_rand(cells))
        for pair, cells in contingency_tables.items()
    ]
    check(evaluation.compare_clusterings, expected)


def test_adjusted_rand_index_handles_large_weights_and_single_clusters(spark):
    weighted_points = [
        (0, 0, 7 * 10**9),
        (0, 10, 3 * 10**9 + 1),
        (10, 0, 9 * 10**11),
        (10, 10, 5),
    ]
    centre_sets = {"a": {0: (0, 0), 1: (10, 0)}, "b": {0: (0, 0), 1: (0, 10)}}
    centre_sets |= {"c": {4: (0, 0)}, "d": {9: (5, 5)}}
    expected = []
    for pair in combinations(centre_sets, 2):
        cells = Counter()
        for *point, weight in weighted_points:
            cells[
                tuple(brute_force.nearest(point, centre_sets[name]) for name in pair)
            ] += weight
        expected.append((*pair, len(cells), brute_force.adjusted_rand(cells)))
    points_df = create_small_dataframe(
        spark, weighted_points, "x BIGINT, y BIGINT, weight BIGINT"
    )
    assert_close(rows(compare_clusterings(points_df, centre_sets)), expected)


def test_cluster_migration(check, tiers):
    def assign_clusters(postings):
        points = brute_force.question_points(postings, LanguageAxis())
        return {key: brute_force.nearest(point, tiers) for key, point in points.items()}

    old = assign_clusters(POSTINGS)
    new = assign_clusters(brute_force.merged(POSTINGS, sites.edge_case_feed()))
    transitions = Counter((old.get(key), new.get(key)) for key in old | new)
    check(
        feed.cluster_migration, [(*pair, count) for pair, count in transitions.items()]
    )


def test_kmedians_fit(check, tiers):
    metric = brute_force.manhattan
    centre_fn = brute_force.truncated_median
    centres, iterations = brute_force.fit(
        POINT_COORDINATES, tiers, metric=metric, middle=centre_fn
    )
    clusters = brute_force.clusters(POINT_COORDINATES, centres, metric)
    expected = [
        (key, *centre, len(clusters.get(key, [])), iterations)
        for key, centre in centres.items()
    ]
    check(fits.kmedians_fit, expected)


def test_kmeans_per_language(check):
    expected = []
    for lang, keys in BY_LANGUAGE.items():
        scores = [(HIGH_SCORES[key],) for key in keys]
        centres, iterations = brute_force.fit(scores, {0: (1,), 1: (15,), 2: (121,)})
        clusters = brute_force.clusters(scores, centres)
        for tier, (centre,) in centres.items():
            expected.append(
                (lang, tier, centre, len(clusters.get(tier, [])), iterations)
            )
    check(fits.kmeans_per_language, expected)


def test_spread_sweep(check, tiers):
    expected = []
    for spread in (1, 10, 100, 500, 50_000):
        points = question_coordinates(spread)
        initial_centres = {
            key: (cx * spread // 50_000, cy) for key, (cx, cy) in tiers.items()
        }
        centres, iterations = brute_force.fit(points, initial_centres)
        clusters = brute_force.clusters(points, centres)
        lang_counts = [Counter(x for x, _ in members) for members in clusters.values()]
        purity = 100 * sum(max(counts.values()) for counts in lang_counts) / len(points)
        expected.append(
            (
                spread,
                iterations,
                len(lang_counts),
                sum(len(counts) > 1 for counts in lang_counts),
                purity,
            )
        )
    check(fits.spread_sweep, expected)


def test_kmeans_elbow_sweep(check, odd_site):
    expected, prev_inertia = [], None
    for name in ("size_005", "size_015", "size_030"):
        centres, iterations = brute_force.fit(
            question_coordinates(), read_centres(odd_site, name)
        )
        inertia = float(brute_force.inertia(question_coordinates(), centres))
        expected.append(
            (
                name,
                len(centres),
                iterations,
                inertia,
                prev_inertia and inertia / prev_inertia,
            )
        )
        prev_inertia = inertia
    check(fits.kmeans_elbow_sweep, expected)
