"""Tests for dump line parsing and text file I/O. The malformed lines are synthetic."""

import gzip

import pytest

from tests.compare import rows
from tests.sites import INT_MAX, INT_MIN, LONG_MAX, LONG_MIN, EDGE_CASE_LINES
from threadlens import DataQualityError
from threadlens.operators.parsing import classify_lines, malformed_lines, parse_postings
from threadlens.runtime import create_small_dataframe
from threadlens.sources.text import read_dump, write_dump

WELL_FORMED = {
    "1,1,3,,5,Java": (1, 1, 3, None, 5, "Java"),
    "2,2,,1,4,": (2, 2, None, 1, 4, None),
    "2,3,,1,9": (2, 3, None, 1, 9, None),
    "2,3,,1,9,,,,": (2, 3, None, 1, 9, None),
    "1,10,,,-2,C#,extra,fields": (1, 10, None, None, -2, "C#"),
    "1,12,,,3,,x": (1, 12, None, None, 3, ""),
    '1,12,,,3," Java,Scala"': (1, 12, None, None, 3, '" Java'),
    "+07,+0000000000000000000012,,,-0": (7, 12, None, None, 0, None),
    f"2,{LONG_MIN},,{LONG_MAX},{INT_MIN}": (2, LONG_MIN, None, LONG_MAX, INT_MIN, None),
}

MALFORMED = {
    "": "too_few_fields",
    "1,12,,,,,": "too_few_fields",
    "2;12;;1;0": "too_few_fields",
    "type,id,accepted,parent,score": "bad_posting_type",
    "1, 12,,,x": "bad_id",
    f"1,{LONG_MAX + 1},,,0": "bad_id",
    "1,12,NULL,,0": "bad_accepted_answer",
    "2,12,, ,0": "bad_parent_id",
    "1,12,,,,Java": "bad_score",
    "2,12,,1,1.0": "bad_score",
    "2,12,,1,٣": "bad_score",
    f"2,12,,1,{INT_MAX + 1}": "bad_score",
}


@pytest.fixture
def lines(spark):
    return lambda values: create_small_dataframe(spark, zip(values), "value STRING")


def test_well_formed_lines_are_parsed_into_fields(lines):
    parsed = {row[0]: row[1:] for row in rows(classify_lines(lines(WELL_FORMED)))}
    assert parsed == {line: (*fields, None) for line, fields in WELL_FORMED.items()}


def test_malformed_lines_report_first_parse_error(lines):
    assert dict(rows(malformed_lines(lines([*WELL_FORMED, *MALFORMED])))) == MALFORMED


def test_strict_parsing_fails_only_on_a_malformed_line(lines):
    assert parse_postings(lines(WELL_FORMED), strict=True).count() == len(WELL_FORMED)
    with pytest.raises(DataQualityError, match="1,x,,,0.*bad_id"):
        parse_postings(lines([*WELL_FORMED, "1,x,,,0"]), strict=True)


def test_dump_lines_round_trip(spark, lines, output):
    write_dump(lines(EDGE_CASE_LINES * 2), output)
    assert rows(read_dump(spark, output).select("value")) == sorted(
        zip(EDGE_CASE_LINES * 2)
    )


def test_read_dump_supports_gzip_and_special_characters_in_filenames(spark, tmp_path):
    (tmp_path / "c++ 100%.csv").write_bytes(b"1,1,,,0,C++\r\n2,2,,1,3")
    (tmp_path / "rest.csv.gz").write_bytes(gzip.compress(b"2,3,,1,4\n"))
    assert rows(read_dump(spark, str(tmp_path))) == [
        ("c++ 100%.csv", "1,1,,,0,C++"),
        ("c++ 100%.csv", "2,2,,1,3"),
        ("rest.csv.gz", "2,3,,1,4"),
    ]
