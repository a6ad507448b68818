"""Find and replace text spans row by row, using only Spark SQL functions.

A span is a struct with a `start` and an `end`. Nothing here needs a shuffle, and the cost is close
to linear in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indexing into a UTF-8 string is a linear scan, so texts are split into pages of this many characters.
_PAGE_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; Spark doesn't reuse subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_level(totals: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(total, F.get(totals, i - stride)), total
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_level)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as spans with a `value`. Matches must be non-empty."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        match_spans = F.zip_with(
            matches, prefix_scan(end_deltas, operator.add), make_span
        )
        return F.when(F.size(matches) > 0, match_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def union(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""

    def merge_spans(max_ends: Column) -> Column:
        def merge_groups(group_starts: Column) -> Column:
            def merge_group(first: Column, i: Column) -> Column:
                last = F.coalesce(F.get(group_starts, i + 1), F.size(max_ends)) - 1
                return F.struct(
                    spans[first]["start"].alias("start"), max_ends[last].alias("end")
                )

            return F.transform(group_starts, merge_group)

        def mark_group_start(span: Column, i: Column) -> Column:
            return F.when((i == 0) | (span["start"] > F.get(max_ends, i - 1)), i)

        return let(
            F.filter(F.transform(spans, mark_group_start), lambda i: i.isNotNull()),
            merge_groups,
        )

    return let(prefix_scan(spans["end"], F.greatest), merge_spans)


def extract(text: Column, spans: Column) -> Column:
    """Return the substring that each span covers. Spans may overlap and be in any order."""

    def extract_from_pages(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start, end = span["start"], span["end"]
            first_page, last_page = (
                F.floor(offset / _PAGE_SIZE).cast("int") for offset in (start, end)
            )
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return F.substr(page_text, start % _PAGE_SIZE + 1, end - start)

        return F.transform(spans, extract_span)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0),
        extract_from_pages,
    )


def replace(text: Column, spans: Column, replacement: str) -> Column:
    """Replace sorted, disjoint spans with `replacement`. A text without spans is unchanged."""

    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def replace_spans(target_spans: Column) -> Column:
        gap_starts = F.concat(F.array(F.lit(0)), target_spans["end"])
        gap_ends = F.concat(target_spans["start"], F.array(F.length(text)))
        replaced = F.array_join(
            extract(text, F.zip_with(gap_starts, gap_ends, make_gap)), replacement
        )
        return F.when(F.size(target_spans) > 0, replaced).otherwise(text)

    return let(spans, replace_spans)
