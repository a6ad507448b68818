"""Column expressions for product codes and other keys. Strings are never trimmed or case-folded."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.classifications import CATCH_ALL_HEADING, CHAPTER_DIGITS, HEADING_DIGITS
from tradeloom.functions.values import as_column


def code_prefix(code: Column | str, digits: int) -> Column:
    """Truncate the code to `digits` characters. Shorter codes are unchanged."""
    return F.substring(code, 1, digits)


def heading_of(code: Column | str) -> Column:
    """Return the four-digit heading of an HS92 code."""
    return code_prefix(code, HEADING_DIGITS)


def chapter_of(code: Column | str) -> Column:
    """Return the two-digit chapter of an HS92 code."""
    return code_prefix(code, CHAPTER_DIGITS)


def has_depth(code: Column | str, digits: int) -> Column:
    """Check whether the code has exactly `digits` characters."""
    return F.length(code) == digits


def is_product(heading: Column | str) -> Column:
    """Return a predicate that excludes null and catch-all headings."""
    return as_column(heading) != CATCH_ALL_HEADING


def require_non_null(code: Column | str, message: Column | str) -> Column:
    """Return the code, failing the job on a null without a separate validation pass."""
    return F.coalesce(code, F.raise_error(message))


def strip_key_prefix(text: Column | str) -> Column:
    """Extract the value after the last `=` in a partition directory name such as `year=1990`."""
    return F.substring_index(text, "=", -1)


def in_years(years: Collection[int]) -> Column:
    """Filter on `year`, as a range where possible so that Parquet statistics can skip files."""
    sorted_years = sorted(set(years))
    if sorted_years and sorted_years[-1] - sorted_years[0] + 1 == len(sorted_years):
        return F.col("year").between(sorted_years[0], sorted_years[-1])
    return F.col("year").isin(sorted_years)
