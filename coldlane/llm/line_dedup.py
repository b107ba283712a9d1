"""Remove boilerplate lines (menus, footers, notices) that repeat across a site's pages.

Only line hashes are shuffled for counting, after partial aggregation in each task. The result is
one list of hashes per host, no longer than the host's mean lines per page divided by ``max_ratio``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_union,
    btrim,
    col,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coldlane.functions.columns import named_columns
from coldlane.llm.columns import doubling_steps, let, text_or_empty, with_lookup_fields
from coldlane.operators.joins import lookup
from coldlane.operators.lineage import materialize, materialized

# Non-rendered markup, tags that cause a line break, and the most common HTML entities.
_HIDDEN_HTML_PATTERN = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p"
    "|pre|section|table|td|th|title|tr|ul"
)
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def drop_boilerplate_lines(
    docs: DataFrame, host: str | Column, max_ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of a host's pages from all of its pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all
    their content. Lines are split on line feeds and trimmed before comparison. Blank lines and
    lines exactly at ``max_ratio`` are kept.

    Adds ``n_lines``, ``n_dropped`` and ``kept_text``. Every row counts as a page, including
    duplicates, and a line counts once per page. Null hosts are grouped as one host. Null or empty
    text counts as a page with no lines and is left unchanged. Long text is not truncated. Empty
    input returns an empty DataFrame.
    """
    host = col(host) if isinstance(host, str) else host
    boilerplate = _find_boilerplate_hashes(
        docs.select(host.alias("host"), "text"), max_ratio, min_pages
    )

    def build_result(lines: Column, kept_lines: Column) -> Column:
        return struct(
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size(kept_lines)).cast("long").alias("n_dropped"),
            when(isnotnull("text"), array_join(kept_lines, "\n")).alias("kept_text"),
        )

    def filter_lines(lines: Column, boilerplate_hashes: Column) -> Column:
        kept_lines = F.filter(
            lines, lambda line: ~_in_sorted_array(_line_hash(line), boilerplate_hashes)
        )
        return let(
            when(boilerplate_hashes.isNull(), lines).otherwise(kept_lines),
            lambda filtered: build_result(lines, filtered),
        )

    return with_lookup_fields(
        docs,
        host,
        boilerplate,
        lambda host_row: let(
            _split_lines(), lambda lines: filter_lines(lines, host_row["lines"])
        ),
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without ``www.``. Returns null if there is no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text from HTML, with one line per non-empty block element."""
    blocks = regexp_replace(
        html, rf"(?is)<(?:{_HIDDEN_HTML_PATTERN}|/?(?:{_BLOCK_TAGS})\b[^<>]*>)", "\n"
    )
    lines = split(regexp_replace(blocks, r"<[a-zA-Z/!][^<>]*>", ""), "\n")
    return reduce(
        lambda text, entity: replace(text, *map(lit, entity)),
        _HTML_ENTITIES.items(),
        array_join(array_remove(lines, ""), "\n"),
    )


@materialized
def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted boilerplate line hashes for each host that has any."""
    # Add a blank sentinel line to every page so the same aggregation also counts pages per host.
    blank_hash = _line_hash(lit(""))
    line_hash = explode(
        array_union(transform(_split_lines(), _line_hash), array(blank_hash))
    )
    line_counts = (
        pages.select("host", line_hash.alias("line")).groupBy("host", "line").count()
    )
    frequent_lines = materialize(line_counts.filter(col("count") >= min_pages))
    page_counts = frequent_lines.filter(col("line") == blank_hash).selectExpr(
        "host", "count AS pages"
    )
    return (
        lookup(
            frequent_lines.filter(col("line") != blank_hash),
            page_counts,
            "host",
            "inner",
            match_nulls=True,
        )
        .filter(col("count") / col("pages") > max_ratio)
        .groupBy("host")
        .agg(*named_columns(lines="sort_array(collect_list(line))"))
    )


def _split_lines() -> Column:
    return when(text_or_empty() == "", array()).otherwise(split("text", "\n"))


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r\f\v")))


def _in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Check whether a non-empty ascending array contains ``value``, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(sorted_array, index + step) <= target, index + step
            ).otherwise(index)

        return (
            sorted_array[
                aggregate(reverse(doubling_steps(sorted_array)), lit(0), advance)
            ]
            == target
        )

    return let(value, binary_search)
