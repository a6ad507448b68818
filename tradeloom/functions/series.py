"""Window expressions for yearly time series.

A series has at most one row per year, so window size does not grow with the volume of trade.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def year_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by year."""
    return Window.partitionBy(*keys).orderBy("year")


def value_at_year_offset(
    value: Column | str, keys: Sequence[str], offset: int
) -> Column:
    """Return the value exactly `offset` calendar years away, or null if that year is missing."""
    return F.max(value).over(year_window(keys).rangeBetween(offset, offset))


def consecutive_run_id(keys: Sequence[str]) -> Column:
    """Return an ID for each run of consecutive years within a series (gaps and islands)."""
    return F.col("year") - F.row_number().over(year_window(keys))
