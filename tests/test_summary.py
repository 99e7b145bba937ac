"""Tests for cluster summaries and the text report."""

from pathlib import Path

import pytest

from tests.compare import rows
from threadlens import DEFAULT_LANGUAGES, DataQualityError, LanguageAxis
from threadlens.operators.points import collapse_duplicates
from threadlens.operators.summary import (
    label_with_language,
    report_lines,
    summarise_clusters,
)
from threadlens.sources.text import write_report


@pytest.fixture
def summarise(points):
    def build_summary(centres, coords, strict=False):
        weighted_df = collapse_duplicates(points(coords))
        centres_by_id = dict(enumerate(centres))
        return summarise_clusters(
            label_with_language(weighted_df, centres_by_id, LanguageAxis(), strict)
        )

    return build_summary


def test_pure_clusters_are_ranked_by_median(summarise):
    centres = [(50_000 * index, 50_000 * index) for index in range(7)]
    assert rows(summarise(centres, centres * 3)) == [
        (index, 3, DEFAULT_LANGUAGES[index], 100.0, 100.0, 50_000 * index, index + 1)
        for index in range(7)
    ]


def test_mixed_cluster_reports_exact_language_share_and_is_not_pure(summarise):
    summary_df = summarise([(0, 0)], [(0, 1), (0, 2), (0, 3), (50_000, 10)])
    assert rows(summary_df) == [(0, 4, "JavaScript", 75.0, 0.0, 2, 1)]


def test_ties_break_by_language_index_and_cluster_id(summarise):
    centres = [(125_000, 0), (25_000, 0), (0, 999)]
    summary_df = summarise(centres, [(50_000, 7), (25_000, 7), (100_000, 7)])
    assert rows(summary_df.select("position", "lang")) == [
        (1, "PHP"),
        (2, "JavaScript"),
    ]


def test_out_of_vocabulary_point_is_dropped_or_raises_in_strict_mode(summarise):
    coords = [(0, -3), (0, -4), (750_000, 9)]
    assert rows(summarise([(0, 0)], coords)) == [
        (0, 2, "JavaScript", 100.0, 100.0, -3, 1)
    ]
    with pytest.raises(DataQualityError, match="outside the vocabulary"):
        summarise([(0, 0)], coords, strict=True)


def test_report_is_written_to_single_file_in_line_order(summarise, output):
    coords = [(400_000, 123_456_789), (0, -2), (0, -2), (50_000, 1)]
    report_dir = write_report(
        report_lines(summarise([(400_000, 10**8), (0, 0)], coords)), output
    )
    (report_file,) = Path(report_dir).glob("*.txt")
    assert report_file.read_text().splitlines() == [
        "Resulting clusters:",
        "  Score  Dominant language (%percent)  Questions",
        "=" * 48,
        "     -2  JavaScript        (0.0  %)            3",
        "123456789  Objective-C       (100.0%)            1",
    ]
