"""Turn dump lines of the form ``type,id,accepted,parent,score[,tag]`` into typed postings.

Spark's CSV reader does not fit this format: lines may have five fields or many, quotes mean
nothing, and a padded or decimal number is an error.
"""

from pyspark.sql import DataFrame

from threadlens.operators.gates import require_no_rows

POSTING_COLUMNS = ("posting_type", "id", "accepted_answer", "parent_id", "score", "tag")

# The numeric fields in line order: name, type, and whether the field may be empty.
_NUMBER_FIELDS = (
    ("posting_type", "INT", False),
    ("id", "BIGINT", False),
    ("accepted_answer", "BIGINT", True),
    ("parent_id", "BIGINT", True),
    ("score", "INT", False),
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse ``value`` in a batch or streaming DataFrame, adding the posting columns and ``reason``.

    ``reason`` is null for a well-formed line. Otherwise it names the first parse error, and the
    posting columns should be ignored.
    """
    num_fields = len(_NUMBER_FIELDS)
    cast_exprs = []
    error_cases = [f"WHEN size(fields) < {num_fields} THEN 'too_few_fields'"]
    for index, (name, sql_type, optional) in enumerate(_NUMBER_FIELDS):
        field = f"get(fields, {index})"
        cast_exprs.append(
            f"if({field} RLIKE r'{_INTEGER_PATTERN}', try_cast({field} AS {sql_type}), NULL) AS {name}"
        )
        non_empty_clause = f" AND {field} != ''" if optional else ""
        error_cases.append(f"WHEN {name} IS NULL{non_empty_clause} THEN 'bad_{name}'")
    # Wrapping the split in explode() stops downstream filters from re-evaluating it for each field.
    split_expr = f"explode(array(split(trim(TRAILING ',' FROM value), ',', {num_fields + 2}))) AS fields"
    return (
        lines.selectExpr("*", split_expr)
        .selectExpr("*", *cast_exprs, f"get(fields, {num_fields}) AS tag")
        .selectExpr(
            *lines.columns,
            *POSTING_COLUMNS,
            f"CASE {' '.join(error_cases)} END AS reason",
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed, unchanged, each with its ``reason``."""
    return (
        classify_lines(lines)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )


def parse_postings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One posting per well-formed line. A malformed line is skipped, or fails if ``strict``."""
    if strict:
        require_no_rows(malformed_lines(lines), "malformed line")
    return classify_lines(lines).filter("reason IS NULL").select(*POSTING_COLUMNS)
