"""Extract text and language from HTML using built-in expressions that tolerate malformed tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    expr,
    greatest,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from threadlens.llm.corpus import text_or_empty

# An unclosed element matches to the end of the input, which also keeps matching linear in time.
_NON_RENDERED_PATTERN = r"(?is)<(script|style|title)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)"
_MAIN_TAG_PATTERN = r"(?i)</?(article|main)(?![\w-])[^<>]*>"
_BOILERPLATE_PATTERN = (
    r"(?is)<(nav|header|footer|aside|h1)\b.*?(</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
)

_LANGUAGE_DECLARATION_PATTERN = (
    r"""(?i)<(?:html\b[^<>]*?\blang|meta\b[^<>]*?content-language[^<>]*?\bcontent)"""
    r"""\s*=\s*["']?\s*([\w-]+)"""
)


def extract_main_text(html_col: str) -> Column:
    """Extract body text from article/main elements, falling back to the whole page. Never null."""
    visible_html = regexp_replace(text_or_empty(html_col), _NON_RENDERED_PATTERN, " ")
    initial_state = expr(
        "struct('' AS tag, 0 AS depth, '' AS part, array_repeat('', 0) AS parts)"
    )
    initial_state = initial_state.cast(
        "STRUCT<tag STRING, depth INT, part STRING, parts ARRAY<STRING>>"
    )

    def finalise_parts(read: Column) -> Column:
        unclosed = when(read["depth"] > 0, array_append(read["parts"], read["part"]))
        return unclosed.when(size(read["parts"]) > 0, read["parts"]).otherwise(
            array(visible_html)
        )

    parts = aggregate(
        split(visible_html, f"(?={_MAIN_TAG_PATTERN})"),
        initial_state,
        _parse_segment,
        finalise_parts,
    )
    return array_join(
        transform(parts, lambda p: regexp_replace(p, _BOILERPLATE_PATTERN, " ")), " "
    )


def extract_declared_language(html_col: str) -> Column:
    """Extract the language tag from the ``html`` element or a Content-Language ``meta`` element."""
    return regexp_extract(html_col, _LANGUAGE_DECLARATION_PATTERN, 1)


def _parse_segment(read: Column, piece: Column) -> Column:
    """Advance parser state ``read`` to the next article/main tag, collecting outermost elements."""
    tag_name = lower(regexp_extract(piece, f"^{_MAIN_TAG_PATTERN}", 1))
    in_element = read["depth"] > 0
    outer_tag = when(in_element, read["tag"]).otherwise(tag_name)
    depth_delta = (
        when((tag_name == "") | (tag_name != outer_tag), 0)
        .when(piece.startswith("</"), -1)
        .otherwise(1)
    )
    depth = greatest(read["depth"] + depth_delta, lit(0))
    after_tag = substr(piece, instr(piece, ">") + 1)
    part = when(in_element, concat(read["part"], piece)).otherwise(after_tag)
    closed = when(in_element & (depth == 0), array_append(read["parts"], read["part"]))
    parts = closed.otherwise(read["parts"]).alias("parts")
    return struct(
        outer_tag.alias("tag"), depth.alias("depth"), part.alias("part"), parts
    )
