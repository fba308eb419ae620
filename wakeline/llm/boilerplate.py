"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers.

Lines are classified by the fraction of a host's pages they appear on, so boilerplate on one site may be
content on another. Implemented entirely with Spark expressions.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    conv,
    decode,
    expr,
    instr,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import materialize

# The HTML elements that begin a new line.
_BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h[1-6] head header hr li "
    "main nav ol option p pre section table td th title tr ul"
).split()
# Code points for XHTML named character references.
_ENTITIES = name2codepoint | {"apos": ord("'")}
_CHAR_REFERENCE_PATTERN = (
    r"^(#[0-9]{1,9}|#[xX][0-9A-Fa-f]{1,8}|[A-Za-z][A-Za-z0-9]{1,7});"
)
# Quoted values may contain `>`. Matches never cross a `<`, so an unclosed quote only affects its own tag.
_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+')?)*+"""
_TAG_END_PATTERN = rf"(?:{_ATTRIBUTES_PATTERN}|[^<>]*+)>"
_HIDDEN_CONTENT_PATTERN = (
    r"(?:script\b.*?(?:</script\s*>|\z)|style\b.*?(?:</style\s*>|\z)|!--.*?(?:-->|\z))"
)
_LINE_BREAK_PATTERN = rf"(?is)<(?:{_HIDDEN_CONTENT_PATTERN}|/?(?:{'|'.join(_BLOCK_TAGS)})(?:>|[\s/]{_TAG_END_PATTERN}))"
_OTHER_TAG_PATTERN = rf"<[A-Za-z/!?]{_TAG_END_PATTERN}"
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
# Right-trimming scans the whole line, so only do it when there is trailing whitespace.
_TRIMMED_LINE_SQL = r"""if(endswith(line, ' ') OR endswith(line, '\t') OR endswith(line, '\r'),
                  trim(BOTH ' \t\r' FROM line), trim(LEADING ' \t\r' FROM line))"""


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract text from HTML with a line per block element, stripping tags, scripts, styles and comments.

    Character references are decoded once. Unknown named references are left unchanged.
    """
    text = regexp_replace(
        regexp_replace(html, _LINE_BREAK_PATTERN, "\n"), _OTHER_TAG_PATTERN, ""
    )

    def parse_segment(segment: Column, index: Column) -> Column:
        code_point = transform(
            array(regexp_extract(segment, _CHAR_REFERENCE_PATTERN, 1)),
            _reference_to_code_point,
        )[0]
        return struct(segment.alias("text"), when(index > 0, code_point).alias("code"))

    def decode_segment(segment: Column, index: Column) -> Column:
        remainder = substr(segment.text, instr(segment.text, ";") + 1)
        unchanged = when(index == 0, segment.text).when(
            segment.code.isNull(), concat(lit("&"), segment.text)
        )
        return unchanged.otherwise(concat(_code_point_to_char(segment.code), remainder))

    return array_join(
        transform(transform(split(text, "&"), parse_segment), decode_segment), ""
    )


def _reference_to_code_point(reference: Column) -> Column:
    """Resolve a character reference, given without its `&` and `;`, to a code point, or null if unknown."""
    entity_map = expr(
        f"map({', '.join(f'{name!r}, {code}L' for name, code in _ENTITIES.items())})"
    )
    return (
        when(
            lower(reference).startswith("#x"),
            conv(substr(reference, lit(3)), 16, 10).cast("bigint"),
        )
        .when(reference.startswith("#"), substr(reference, lit(2)).cast("bigint"))
        .otherwise(try_element_at(entity_map, reference))
    )


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to a character, mapping no-break spaces to spaces and invalid values to U+FFFD."""
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    char = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return (
        when(code_point == _ENTITIES["nbsp"], " ")
        .when(is_valid, char)
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def remove_boilerplate(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """Remove lines from each `text` that appear on more than `max_ratio` of the pages of its `host`.

    A line counts once per page and must appear on at least `min_pages`. For hosts with fewer than `min_pages /
    max_ratio` pages only that minimum matters, so a small site that publishes a story twice loses it. Lines are
    compared by 64-bit hash after trimming spaces, tabs and carriage returns. Blank lines are dropped and not
    counted.

    Adds `n_lines` and `n_dropped`, overwriting existing columns with those names, and preserves all other
    columns. Every row counts as a page of its host, including duplicates and rows with empty or null text.
    Null text stays null. Pages with a null host have no boilerplate removed. Long texts are processed in
    full, and empty input produces empty output.
    """
    lines_sql = f"filter(split(coalesce(page.text, ''), '\\n'), line -> {_TRIMMED_LINE_SQL} != '')"
    page_lines = pages.selectExpr("struct(*) AS page", "host").selectExpr(
        "*", f"{lines_sql} AS lines"
    )
    host_lookup = LookupTable(
        _find_boilerplate_hashes(
            page_lines.where("host IS NOT NULL"), max_ratio, min_pages
        )
    )
    max_hashes = host_lookup.rows.selectExpr(
        "coalesce(max(size(boilerplate)), 1)"
    ).first()[0]

    is_boilerplate = _binary_search_sql(
        "boilerplate", f"xxhash64({_TRIMMED_LINE_SQL})", max_hashes
    )
    filtered = host_lookup.join_to(
        page_lines, ["host"], "left", salt_by=["to_json(page)"]
    ).selectExpr(
        "page",
        "size(lines) AS n_lines",
        f"filter(lines, line -> NOT {is_boilerplate}) AS kept",
    )
    cleaned = (
        col("page")
        .withField("text", expr("if(page.text IS NULL, NULL, array_join(kept, '\\n'))"))
        .withField("n_lines", expr("bigint(n_lines)"))
        .withField("n_dropped", expr("bigint(n_lines - size(kept))"))
    )
    return filtered.select(cleaned.alias("page")).select("page.*")


def _find_boilerplate_hashes(
    page_lines: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return a sorted array of boilerplate line hashes for each host.

    Regardless of page count, the array size is below the host's mean lines per page divided by `max_ratio`.
    """
    hashes = page_lines.selectExpr(
        "host", f"transform(lines, line -> xxhash64({_TRIMMED_LINE_SQL})) AS hashes"
    )
    occurrences = hashes.selectExpr("host", "explode(array_distinct(hashes)) AS line")
    repeated = materialize(
        aggregate(occurrences, ["host", "line"], pages="count(*)").where(
            f"pages >= {min_pages}"
        )
    )
    page_counts = LookupTable(aggregate(page_lines, ["host"], all_pages="count(*)"))
    frequent = page_counts.join_to(repeated, ["host"], salt_by=["line"]).where(
        expr("pages / all_pages") > max_ratio
    )
    return aggregate(frequent, ["host"], boilerplate="sort_array(collect_list(line))")


def _binary_search_sql(sorted_array: str, value: str, max_size: int) -> str:
    """Build SQL that binary searches an array of at most `max_size` values. A null array is treated as empty."""
    strides = ", ".join(str(1 << bit) for bit in reversed(range(max_size.bit_length())))
    step = f"(at, stride) -> if(get({sorted_array}, at + stride) <= sought, at + stride, at)"
    return f"exists(array({value}), sought -> get({sorted_array}, aggregate(array({strides}), 0, {step})) <=> sought)"
