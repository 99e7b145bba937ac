"""Tests for joining, nesting, scoring and vectorising threads."""

import pytest

from tests.compare import rows
from tests.sites import EDGE_CASE_TAGS, Posting, answer, question
from threadlens import DEFAULT_LANGUAGES, DataQualityError, LanguageAxis, SettingsError
from threadlens.operators import points as point_operators
from threadlens.operators import threads
from threadlens.operators.paging import high_scores_of_pages, thread_pages
from threadlens.operators.points import answered_questions, build_points, vectorize
from threadlens.operators.quality import require_valid_postings

AXIS = LanguageAxis()

POSTINGS = [
    question(1, "Java", 5, accepted=3),
    answer(2, 1, 4),
    answer(3, 1, 9),
    question(4, "Python"),
    answer(5, 4, -3),
    answer(6, 4, -1),
    question(7, "Rust", 2),
    answer(8, 99, 50),
    Posting(9, 3, None, 7, 1, "Java"),
    question(10, "C#", -2),
    answer(11, 10, 7),
]
POINTS = [(1, 50_000, 9), (4, 150_000, 0), (10, 200_000, 7)]


def test_only_answered_questions_produce_pairs_and_points(table):
    postings_df = table("postings", POSTINGS)
    assert threads.join_answers(postings_df, strict=True).count() == 5
    assert rows(build_points(postings_df, AXIS)) == POINTS
    assert (
        rows(vectorize(threads.high_scores(postings_df), AXIS, strict=True)) == POINTS
    )
    require_valid_postings(postings_df, DEFAULT_LANGUAGES)


def test_duplicate_question_multiplies_pairs_but_not_points(table):
    postings_df = table("postings", [*POSTINGS, question(1, "PHP")])
    assert threads.join_answers(postings_df).count() == 7
    assert rows(build_points(postings_df, AXIS)) == POINTS


def test_duplicate_questions_resolve_to_minimum_tag(table):
    tags = [*EDGE_CASE_TAGS, *DEFAULT_LANGUAGES]
    tag_pairs = list(enumerate((a, b) for a in tags for b in tags))
    postings = [
        row
        for key, (a, b) in tag_pairs
        for row in (question(key, a), question(key, b), answer(-1, key))
    ]
    min_tags = {
        key: min(pair, key=lambda tag: (tag or "").encode()) for key, pair in tag_pairs
    }
    assert rows(build_points(table("postings", postings), AXIS)) == [
        (key, 50_000 * DEFAULT_LANGUAGES.index(tag), 0)
        for key, tag in min_tags.items()
        if tag in DEFAULT_LANGUAGES
    ]


def test_language_names_are_escaped_in_sql(table):
    languages = ("it's", "back\\slash", "${env:HOME}", "🐍", "%s")
    postings = [
        row
        for n, tag in enumerate(languages)
        for row in (question(n, tag), answer(9, n))
    ]
    axis = LanguageAxis(languages, spread=3)
    decoded_df = point_operators.decode_language(
        build_points(table("postings", postings), axis), axis
    )
    assert rows(decoded_df.select("question_id", "lang")) == list(enumerate(languages))


def test_strict_join_rejects_answer_without_parent(table):
    postings_df = table("postings", [*POSTINGS, answer(12, None)])
    assert threads.join_answers(postings_df).count() == 5
    with pytest.raises(DataQualityError, match="without a parent: id=12"):
        threads.join_answers(postings_df, strict=True)


@pytest.mark.parametrize("tag", ["Rust", "java", None])
def test_answered_question_without_known_language_fails_validation(table, tag):
    postings_df = table("postings", [*POSTINGS, question(12, tag), answer(13, 12)])
    with pytest.raises(DataQualityError, match="question_id=12"):
        vectorize(threads.high_scores(postings_df), AXIS, strict=True)
    with pytest.raises(DataQualityError, match="_tag: 1 rows from id 12"):
        require_valid_postings(postings_df, DEFAULT_LANGUAGES)


def test_point_count_check_reports_expected_and_actual_counts(table):
    answered_df = answered_questions(table("postings", POSTINGS), DEFAULT_LANGUAGES)
    point_operators.require_point_count(answered_df, 3)
    with pytest.raises(DataQualityError, match="expected 4 points, found 3"):
        point_operators.require_point_count(answered_df, 4)


@pytest.mark.parametrize("x", [-50_000, 750_000])
def test_strict_decoding_rejects_out_of_vocabulary_points(points, x):
    valid_coords = [(-49_999, 0), (749_999, 0)]
    decoded_df = point_operators.decode_language(
        points(valid_coords), AXIS, strict=True
    )
    assert rows(decoded_df.select("lang")) == [("Groovy",), ("JavaScript",)]
    with pytest.raises(DataQualityError, match=f"x={x}"):
        point_operators.decode_language(
            points([*valid_coords, (x, 0)]), AXIS, strict=True
        )


def test_pages_contain_all_pairs_in_order_with_skew_on_either_side(table):
    postings = [
        *POSTINGS,
        *[question(1, None), *(answer(n % 700, 1, n % 3) for n in range(2000))],
        *[question(4, f"tag {n % 5}") for n in range(2000)],
        *[answer(11, 10, 7)] * 5000,
    ]
    expected = []
    for key in (1, 4, 10):
        pairs = [
            (a.id, a.score, q.score, q.tag)
            for q in postings
            if (q.posting_type, q.id) == (1, key)
            for a in postings
            if (a.posting_type, a.parent_id) == (2, key)
        ]
        pairs.sort(key=lambda pair: (*pair[:3], pair[3] or ""))
        page_offsets = enumerate(range(0, len(pairs), 70))
        expected += [
            (key, page, pairs[start : start + 70], len(pairs))
            for page, start in page_offsets
        ]
    assert (
        sorted(thread_pages(table("postings", postings), page_size=70).collect())
        == expected
    )


@pytest.mark.usefixtures("no_broadcasts", "fixed_partitions")
def test_thread_skewed_only_by_join_fanout_is_balanced_across_partitions(table):
    regular_rows = [
        row for key in range(1, 9000) for row in (question(key), answer(-key, key))
    ]
    fanout_rows = [question(0, score=n) for n in range(300)] + [
        answer(n, 0) for n in range(400)
    ]
    postings_df = table("postings", regular_rows + fanout_rows)
    for pair_counts_df in (
        threads.join_answers(postings_df).selectExpr(
            "spark_partition_id() AS task", "1 AS n"
        ),
        thread_pages(postings_df, 20).selectExpr(
            "spark_partition_id() AS task", "size(pairs) AS n"
        ),
    ):
        partition_sizes = [
            size for _, size in pair_counts_df.groupBy("task").sum("n").collect()
        ]
        assert (
            sum(partition_sizes) == 8999 + 300 * 400
            and max(partition_sizes) < 2 * sum(partition_sizes) / 8
        )


def test_high_scores_from_pages_match_scores_from_postings(table):
    postings_df = table("postings", [*POSTINGS, question(1, None), question(4, "Go")])
    expected_df = threads.high_scores(postings_df).select(
        "question_id", "tag", "high_score"
    )
    assert rows(high_scores_of_pages(thread_pages(postings_df, page_size=3))) == rows(
        expected_df
    )


def test_thread_pages_rejects_zero_page_size(table):
    with pytest.raises(SettingsError):
        thread_pages(table("postings", POSTINGS), page_size=0)
