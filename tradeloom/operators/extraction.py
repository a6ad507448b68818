"""Filter raw records to the rows that belong in the series."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import (
    SERIES_YEARS,
    DEFAULT_RULES,
    WORLD,
    SourceRules,
    classification,
)
from tradeloom.functions.codes import in_years
from tradeloom.operators.frames import union_with_label

# Trade DataFrames, keyed by the name of the classification they were reported in.
Records = Mapping[str, DataFrame]


def has_partner(world: str = WORLD) -> Column:
    """Return a predicate excluding null partners and world totals (to avoid double counting)."""
    return F.col("partner_iso") != world


def is_detail(source: str) -> Column:
    """Return a predicate for a source's most granular level; the other levels are its roll-ups."""
    return F.col("aggregate_level") == classification(source).detail_level


def in_source_years(
    source: str,
    years: Collection[int] = SERIES_YEARS,
    rules: SourceRules = DEFAULT_RULES,
) -> Column:
    """Return a predicate for the subset of `years` that the source covers."""
    return in_years(rules.years_of(source, years))


def extract(
    df: DataFrame,
    source: str,
    years: Collection[int] = SERIES_YEARS,
    world: str = WORLD,
    rules: SourceRules = DEFAULT_RULES,
) -> DataFrame:
    """Filter a source's raw records to its bilateral detail rows for the given years."""
    return df.where(
        in_source_years(source, years, rules) & is_detail(source) & has_partner(world)
    )


def extract_all(records: Records, years: Collection[int] = SERIES_YEARS) -> DataFrame:
    """Union the bilateral detail rows of all sources, keeping their original codes."""
    return union_with_label(
        {source: extract(df, source, years) for source, df in records.items()}
    )
