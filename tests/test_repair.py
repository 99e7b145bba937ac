"""Test that dump repair keeps one normalised line per posting and quarantines the rest."""

from itertools import count, repeat

import pytest

from tests import sites
from tests.compare import rows
from tests.counters import measure_scan_and_shuffle
from threadlens import DataQualityError, LanguageAxis, Settings
from threadlens.plans import repair
from threadlens.plans.clustering import cluster_dump
from threadlens.plans.repair import RepairedDump, repair_dump
from threadlens.sources.dataset import Dataset
from threadlens.sources.text import read_dump, write_dump

LANGUAGES = ("Zig", "Go")

# Synthetic lines, each mapped to its repaired form or its rejection reason.
REPAIRED_LINES = {
    "+1,001,,,-0, gO\t,extra": "1,1,,,0,Go",
    "1,2,7,,3,ZIG": "1,2,7,,3,Zig",
    "1,3,,,0,Go": "1,3,,,0,Go",
    "2,7,,2,9,Go": "2,7,,2,9,",
    "2,7,,1,-2147483648": "2,7,,1,-2147483648,",
}
REJECTED_LINES = {
    "1,1,,,-5,Zig": "superseded",
    "1,1,4,,0,Go": "superseded",
    "1,1,,,0,Ada": "question_without_language",
    "1,4,,,0": "question_without_language",
    "2,7,1,2,9": "superseded",
    "2,7,,2,8": "superseded",
    "2,8,,4,1": "orphan_answer",
    "2,9,,,1": "answer_without_parent",
    "5,9,,,1": "other_type",
    "2,x,,1,1": "bad_id",
}


@pytest.fixture
def lines(table):
    return lambda values: table("posting_lines", zip(count(), repeat("a.csv"), values))


def read_repaired_lines(spark, repaired):
    return [
        value for (value,) in rows(read_dump(spark, repaired.folder).select("value"))
    ]


def test_repair_passes_strict_mode_and_is_idempotent(spark, lines, output):
    repaired = repair_dump(lines([*REJECTED_LINES, *REPAIRED_LINES]), LANGUAGES, output)
    assert read_repaired_lines(spark, repaired) == sorted(REPAIRED_LINES.values())
    expected = [
        (n, "a.csv", *rejection) for n, rejection in enumerate(REJECTED_LINES.items())
    ]
    assert rows(repaired.quarantine) == expected
    settings = Settings(LanguageAxis(LANGUAGES), k=2)
    cluster_dump(
        spark,
        repaired.folder,
        f"{output}/run",
        settings,
        strict=True,
        expected_points=2,
    )

    repair_dump(lines(REPAIRED_LINES.values()), LANGUAGES, output)
    rerun = RepairedDump.open(spark, output)
    assert (
        read_repaired_lines(spark, rerun) == sorted(REPAIRED_LINES.values())
        and rerun.quarantine.isEmpty()
    )


def test_repair_is_not_published_on_line_count_mismatch(
    spark, lines, output, monkeypatch
):
    monkeypatch.setattr(
        repair, "write_dump", lambda df, path: write_dump(df.limit(4), path)
    )
    with pytest.raises(DataQualityError, match="by 1"):
        repair_dump(lines(REPAIRED_LINES), LANGUAGES, output)
    with pytest.raises(FileNotFoundError):
        RepairedDump.open(spark, output)


def test_repair_reconciles_line_counts_without_extra_scan(spark, tmp_path, output):
    # Synthetic lines: one question with many answers.
    values = ["1,0,,,0,Go", *(f"2,{key},,0,1" for key in range(1, 1000))]
    sites.land(tmp_path, "posting_lines", zip(count(), repeat("a.csv"), values))
    lines_df = Dataset(spark, str(tmp_path)).table("posting_lines")
    repaired, scanned, _ = measure_scan_and_shuffle(
        spark, lambda: repair_dump(lines_df, LANGUAGES, output)
    )
    assert len(read_repaired_lines(spark, repaired)) == len(values)
    assert len(values) < scanned < 9 * len(values)


def test_repair_handles_nulls_and_duplicate_line_ids(
    spark, table, output, no_broadcasts
):
    # Synthetic lines. Two rejected lines share a line id with a valid line.
    valid = [(1, "a.csv", "1,1,,,0,Go"), (2, None, "2,7,,1,3,")]
    rejected = [
        (1, "b.csv", "1,1,,,0,Ada", "question_without_language"),
        (2, "b.csv", "", "too_few_fields"),
        *[(3, "a.csv", "2,7,,1,2", "superseded")] * 2,
        *[(4, "a.csv", "2,8,,5,2", "orphan_answer")] * 2,
        (5, None, None, "bad_posting_type"),
        (None, "a.csv", "1,1,,,9,Go", "superseded"),
    ]
    lines_df = table("posting_lines", valid + [line[:3] for line in rejected])
    repaired = repair_dump(lines_df, LANGUAGES, output)
    assert read_repaired_lines(spark, repaired) == [value for _, _, value in valid]
    assert rows(repaired.quarantine) == rejected


# Synthetic dumps with no valid lines.
@pytest.mark.parametrize("values", [[], ["", "5,9,,,1"]])
def test_line_counts_reconcile_for_empty_or_fully_rejected_dump(
    spark, lines, output, values
):
    repaired = repair_dump(lines(values), LANGUAGES, output)
    assert read_repaired_lines(
        spark, repaired
    ) == [] and repaired.quarantine.count() == len(values)
