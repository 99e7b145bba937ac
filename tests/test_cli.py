"""In-process tests for the command-line interface."""

import pytest

from tests.sites import answer, change, land
from threadlens.cli import main
from threadlens.operators.centres import centres_table
from threadlens.queries import catalogue

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path, output):
    """Write a synthetic dump with two threads and one malformed line, and return its CLI arguments."""
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    (dump_dir / "a.csv").write_text(
        "1,1,,,0,Go\n1,2,,,0,Zig\n2,3,,2,8\n2,4,,1,5\noops\n"
    )
    return ["--input", str(dump_dir), "--output", output]


def test_cluster_prints_report(folders, capsys):
    assert main(["cluster", *folders, "--languages", "Zig", "Go", "-k", "2"]) == 0
    assert capsys.readouterr().out.splitlines()[3:] == [
        "      5  Go                (100.0%)            1",
        "      8  Zig               (100.0%)            1",
    ]


def test_update_prints_report_after_applying_change_feed(
    folders, tmp_path, output, capsys
):
    land(tmp_path, "posting_feed", [change(1, 0, "create", answer(5, 1, 30))])
    update_args = [
        "update",
        "--input",
        str(tmp_path / "posting_feed.parquet"),
        "--output",
        output,
    ]
    assert main(update_args) == 1
    assert "nothing is published" in capsys.readouterr().err
    assert main(["cluster", *folders, "--languages", "Zig", "Go", "-k", "2"]) == 0
    assert main(update_args) == 0
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "      8  Zig               (100.0%)            1",
        "     30  Go                (100.0%)            1",
    ]
    assert main(["cluster", *folders]) == 1
    assert "follows a feed" in capsys.readouterr().err


def test_cluster_accepts_parquet_postings_and_custom_centres(
    spark, small_site, tmp_path, capsys
):
    centres_path = str(tmp_path / "centres")
    centres_table(spark, {0: (0, 0), 1: (700_000, 0)}).write.parquet(centres_path)
    input_args = ["--input", f"{small_site}/postings.parquet", "--format", "parquet"]
    assert (
        main(
            [
                "cluster",
                *input_args,
                "--output",
                str(tmp_path / "out"),
                "--centres",
                centres_path,
            ]
        )
        == 0
    )
    assert len(capsys.readouterr().out.splitlines()) == 3 + 2


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--spread", "0"], "spread must be positive"),
        (["-k", "44"], "multiple of 15"),
        (["--strict"], "malformed line"),
        (["--expected-points", "7"], "expected 7 points, found 0"),
        ([], "JavaScript has 0"),
    ],
)
def test_cluster_prints_error_message_on_failure(folders, capsys, options, message):
    assert main(["cluster", *folders, *options]) == 1
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("command", ["ingest", "watch"])
def test_ingestion_prints_audit_summary(folders, capsys, command):
    assert main([command, *folders]) == 0
    assert "|a.csv|2|2|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_repair_prints_dropped_row_counts_and_output_path(spark, folders, capsys):
    assert main(["repair", *folders, "--languages", "Zig", "Go"]) == 0
    stdout = capsys.readouterr().out
    assert "|too_few_fields|1|" in stdout.replace(" ", "")
    assert spark.read.text(stdout.splitlines()[-1]).count() == 4


def test_queries_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(catalogue())
        and "cluster_dump_to_report" in descriptions
    )


def test_query_writes_result_to_new_directory(spark, small_site, output):
    assert (
        main(["query", "validate_postings", "--data", small_site, "--output", output])
        == 0
    )
    assert spark.read.parquet(output).count() == 7
