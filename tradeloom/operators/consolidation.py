"""Consolidate sources by taking the maximum value that any of them reports for each cell.

Countries adopt a classification late or report only part of their trade in it, so the maximum is
treated as the most complete value. Sources are aggregated to heading level before being compared.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import (
    HEADING_DIGITS,
    SERIES_YEARS,
    SOURCES,
    DEFAULT_RULES,
    SourceRules,
)
from tradeloom.functions.codes import chapter_of
from tradeloom.functions.values import known, total
from tradeloom.operators.conversion import truncate_codes, recode_all
from tradeloom.operators.extraction import Records
from tradeloom.operators.frames import union_with_label, union_all
from tradeloom.schemas import CODE, FLOW_CELL_KEYS, TRADE_COLUMNS, VALUE

SOURCE_COLUMNS = {source: f"{source}_usd" for source in SOURCES}


def heading_rows(
    records: Records,
    correlation: DataFrame,
    years: Collection[int] = SERIES_YEARS,
    rules: SourceRules = DEFAULT_RULES,
) -> DataFrame:
    """Union the detail rows of all sources, recoded to HS92 headings, without aggregating."""
    return truncate_codes(
        union_with_label(recode_all(records, correlation, years, rules))
    )


def consolidate(*staged: DataFrame) -> DataFrame:
    """Return the maximum value per cell across tables that are already aggregated per cell."""
    by_cell = union_all(staged).groupBy("aggregate_level", *FLOW_CELL_KEYS)
    return by_cell.agg(F.max(known(VALUE)).alias(VALUE))


def consolidate_records(
    records: Records,
    correlation: DataFrame,
    years: Collection[int] = SERIES_YEARS,
    rules: SourceRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the consolidated table from raw records in a single shuffle, without staging."""
    sums_df = source_sums(heading_rows(records, correlation, years, rules))
    return sums_df.withColumn("aggregate_level", F.lit(HEADING_DIGITS)).select(
        *TRADE_COLUMNS
    )


def largest_source_sum(where: Column) -> Column:
    """Return an aggregate for the maximum per-source sum of the `heading_rows` matching `where`."""
    return F.greatest(
        *[total(VALUE, where & (F.col("source") == source)) for source in SOURCES]
    )


def source_sums(rows: DataFrame, keys: Sequence[str] = FLOW_CELL_KEYS) -> DataFrame:
    """Sum by key into one column per source (null if it has no rows), and add their maximum."""
    sum_exprs = [
        total(VALUE, F.col("source") == source).alias(column)
        for source, column in SOURCE_COLUMNS.items()
    ]
    return _with_max_source_value(rows.groupBy(*keys).agg(*sum_exprs))


def merge_source_sums(
    sums_df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Re-aggregate each source column of `source_sums` by `keys` and recompute the maximum."""
    sum_exprs = [F.sum(column).alias(column) for column in SOURCE_COLUMNS.values()]
    return _with_max_source_value(sums_df.groupBy(*keys).agg(*sum_exprs, *aggregates))


def _with_max_source_value(sums_df: DataFrame) -> DataFrame:
    return sums_df.withColumn(VALUE, F.greatest(*SOURCE_COLUMNS.values()))


def source_count() -> Column:
    """Count the non-null source columns in a `source_sums` row."""
    return sum(
        F.col(column).isNotNull().cast("int") for column in SOURCE_COLUMNS.values()
    )


def provenance(rows: DataFrame) -> DataFrame:
    """Return each source's value per cell and the `winner`; ties go to the newest source."""
    winner_exprs = [
        F.when(F.col(column) == F.col(VALUE), source)
        for source, column in SOURCE_COLUMNS.items()
    ]
    return source_sums(rows).select(
        *FLOW_CELL_KEYS,
        *SOURCE_COLUMNS.values(),
        source_count().alias("source_count"),
        F.coalesce(*winner_exprs).alias("winner"),
        VALUE,
    )


def consolidate_chapters(rows: DataFrame) -> DataFrame:
    """Consolidate at chapter level and report the `excess_usd` of heading-level consolidation.

    When sources classify the same goods under different headings of a chapter, each heading takes
    its own maximum and the goods are double-counted. The excess measures this double counting.
    """
    keys = [name for name in FLOW_CELL_KEYS if name != CODE]
    chapters_df = merge_source_sums(
        source_sums(rows),
        [*keys, chapter_of(CODE).alias("chapter_code")],
        F.sum(VALUE).alias("headings_usd"),
    )
    excess = F.col("headings_usd") - F.col(VALUE)
    return chapters_df.select(
        *keys, "chapter_code", VALUE, "headings_usd", excess.alias("excess_usd")
    )
