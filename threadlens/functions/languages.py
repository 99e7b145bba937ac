"""Expressions that convert between tags, language indices and language names.

Each takes a column name and the ordered vocabulary. Tags are matched exactly, without trimming,
case folding or splitting.
"""

import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

_ASCII_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _sql_string_literal(text: str) -> str:
    """Quote ``text`` as a SQL literal, escaping quotes, backslashes and ``${...}`` variables."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def _sql_string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(_sql_string_literal, values))})"


def language_index(tag_col: str, languages: Sequence[str]) -> Column:
    """Return the tag's zero-based index in the vocabulary, or null if it is not found."""
    return expr(
        f"nullif(array_position({_sql_string_array(languages)}, {tag_col}), 0) - 1"
    )


def language_name(index_col: str, languages: Sequence[str]) -> Column:
    """The language at an index; null outside the vocabulary."""
    return expr(f"get({_sql_string_array(languages)}, try_cast({index_col} AS INT))")


def suggested_language(tag_col: str, languages: Sequence[str]) -> Column:
    """Return the first matching language, ignoring ASCII case and spaces or tabs around the tag."""
    trimmed_tag = rf"trim(BOTH ' \t' FROM {tag_col})"
    lower_tag = f"translate({trimmed_tag}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    lower_languages = _sql_string_array(
        language.translate(_ASCII_TO_LOWER) for language in languages
    )
    return language_name(
        f"array_position({lower_languages}, {lower_tag}) - 1", languages
    )


def tag_rank(tag_col: str, languages: Sequence[str]) -> Column:
    """Return the tag's integer sort rank relative to the vocabulary (bytewise, nulls first).

    Languages get odd ranks and all tags between two languages share an even rank. A group's minimum
    rank therefore identifies whether its minimum tag is a language, and which one. Unlike ``min``
    over strings, this runs as a hash aggregate and keeps long tags out of the shuffle.
    """
    when_clauses = " ".join(
        f"WHEN {tag_col} <= {literal} THEN {2 * position} + int({tag_col} = {literal})"
        for position, literal in enumerate(map(_sql_string_literal, sorted(languages)))
    )
    return expr(
        f"CASE WHEN {tag_col} IS NULL THEN 0 {when_clauses} ELSE {2 * len(languages)} END"
    )


def language_index_from_rank(rank_col: str, languages: Sequence[str]) -> Column:
    """Convert a ``tag_rank`` to its language index, or null for out-of-vocabulary tags."""
    indices = sorted(range(len(languages)), key=languages.__getitem__)
    return expr(
        f"get(array({', '.join(f'NULL, {index}L' for index in indices)}), {rank_col})"
    )
