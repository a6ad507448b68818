"""Apply revisions to raw records, measure their impact and build their version history.

A record's revisions are ordered by `revised_at`, then `revision_id`, never by arrival order.
"""

from collections.abc import Collection
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.classifications import SERIES_YEARS, SOURCES
from tradeloom.functions.codes import in_years
from tradeloom.functions.values import total
from tradeloom.operators.consolidation import heading_rows, largest_source_sum
from tradeloom.operators.extraction import Records
from tradeloom.operators.frames import join_null_safe, union_with_label
from tradeloom.operators.totals import filings
from tradeloom.schemas import (
    FILING_KEYS,
    FLOW_CELL_KEYS,
    RECORD_KEYS,
    REVISION_HISTORY,
    TRADE_COLUMNS,
    VALUE,
)
from tradeloom.sources.scratch import materialize

_ORDER_COLUMNS = ("revised_at", "revision_id")

# Sentinels for a null timestamp (in microseconds) and a null ID, and the ID count including null.
_NULL_TIME = -5 * 10**18
_NULL_ID = Decimal(-(2**63) - 1)
_ID_COUNT = Decimal(2**64 + 1)

# Values are whole dollars, so a smaller difference is floating-point error from summing doubles.
MIN_CHANGE_USD = 0.5

# Maximum number of reporters to push down to a scan as a filter.
_MAX_PUSHDOWN_REPORTERS = 1000


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each record, including withdrawals.

    Uses an aggregation instead of a ranking window, so hot keys are reduced before the shuffle.
    """
    columns = (VALUE, "withdrawn", "revision_id", "revised_at")
    latest_exprs = [F.max_by(name, "recency").alias(name) for name in columns]
    return (
        revisions.withColumn("recency", _revision_sort_key())
        .groupBy(*RECORD_KEYS)
        .agg(*latest_exprs)
    )


def _revision_sort_key() -> Column:
    """Encode the revision order as a single numeric sort key, with nulls first.

    A numeric key allows hash aggregation, whereas a struct makes Spark sort all rows twice.
    """
    micros = F.coalesce(
        F.unix_micros(F.col("revised_at").cast("timestamp")), F.lit(_NULL_TIME)
    )
    return micros * F.lit(_ID_COUNT) + F.coalesce("revision_id", F.lit(_NULL_ID))


def revised_years(
    revisions: DataFrame, years: Collection[int] = SERIES_YEARS
) -> list[int]:
    """Return the sorted subset of `years` with at least one revision."""
    years_df = revisions.where(in_years(years)).select("year").distinct()
    return sorted(row.year for row in years_df.collect())


def filter_known_sources(revisions: DataFrame) -> DataFrame:
    """Keep the revisions whose source is one of the raw tables."""
    return revisions.where(F.col("source").isin(*SOURCES))


def apply_revisions(stacked: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert the latest revisions, replacing all rows of each key and deleting withdrawn records.

    Unrevised rows must be preserved individually, so they are joined without pre-aggregation. If
    `winners` is too large to broadcast, adaptive query execution splits any skewed partitions.
    """
    unrevised_df = join_null_safe(stacked, winners, RECORD_KEYS, "left_anti").select(
        *RECORD_KEYS, VALUE
    )
    return unrevised_df.unionByName(
        winners.where(~F.col("withdrawn")).select(*RECORD_KEYS, VALUE)
    )


def correct_records(records: Records, winners: DataFrame) -> dict[str, DataFrame]:
    """Run `apply_revisions` on each source's raw table."""
    corrected = {}
    for source, df in records.items():
        updates_df = winners.where(F.col("source") == source)
        corrected[source] = apply_revisions(
            union_with_label({source: df}), updates_df
        ).select(*TRADE_COLUMNS)
    return corrected


def revised_heading_rows(
    records: Records,
    winners: DataFrame,
    correlation: DataFrame,
    years: Collection[int] = SERIES_YEARS,
) -> DataFrame:
    """Return both the original and the `corrected` `heading_rows` of the revised filings.

    Cells in other filings cannot change, so only the revised years and reporters are read.
    """
    filings_df = filings(winners)
    reporters = (
        filings_df.select("reporter_iso").distinct().take(_MAX_PUSHDOWN_REPORTERS + 1)
    )
    reporter_filter = F.lit(True)
    if len(reporters) <= _MAX_PUSHDOWN_REPORTERS:
        reporter_filter = F.col("reporter_iso").isin(
            [reporter for (reporter,) in reporters]
        )
    versions = {
        source: _original_and_corrected_records(
            df.where(reporter_filter).join(filings_df, list(FILING_KEYS), "left_semi"),
            winners.where(F.col("source") == source),
        )
        for source, df in records.items()
    }
    return heading_rows(versions, correlation, revised_years(filings_df, years))


def _original_and_corrected_records(raw_df: DataFrame, winners: DataFrame) -> DataFrame:
    """Match records to their latest revision by aggregating, so duplicates are reduced map-side."""
    keys = ["aggregate_level", *FLOW_CELL_KEYS]
    withdrawn = F.col("withdrawn")
    original = total(VALUE, withdrawn.isNull())
    corrected = F.when(F.count(withdrawn) == 0, original).otherwise(
        total(VALUE, ~withdrawn)
    )
    return (
        raw_df.unionByName(winners, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.create_map(F.lit(False), original, F.lit(True), corrected).alias(
                "versions"
            )
        )
        .select(*keys, F.explode("versions").alias("corrected", VALUE))
        .where(F.col(VALUE).isNotNull())
    )


def revision_impact(
    records: Records,
    winners: DataFrame,
    correlation: DataFrame,
    years: Collection[int] = SERIES_YEARS,
) -> DataFrame:
    """Return the consolidated cells that the latest revisions would add, remove or change."""
    versions_df = revised_heading_rows(records, winners, correlation, years)
    cells_df = versions_df.groupBy(*FLOW_CELL_KEYS).agg(
        largest_source_sum(~F.col("corrected")).alias("old_usd"),
        largest_source_sum(F.col("corrected")).alias("new_usd"),
    )
    old, new = F.col("old_usd"), F.col("new_usd")
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.abs(new - old) >= MIN_CHANGE_USD, "changed")
    )
    return cells_df.select(*FLOW_CELL_KEYS, change.alias("change"), old, new).dropna(
        subset="change"
    )


def revision_history(revisions: DataFrame, num_slices: int | None = None) -> DataFrame:
    """Build an SCD Type 2 history: each distinct revision with its `version` and validity period.

    A window partitioned only by record key would send a hot key to a single task. Instead, the feed
    is range-partitioned into `num_slices` equal slices (by default, Spark chooses how many). Each
    slice is numbered independently, then the few records that span a boundary are adjusted.
    """
    deduped_df = revisions.select(
        "revision_id", *RECORD_KEYS, VALUE, "withdrawn", "revised_at"
    ).distinct()
    partitioned_df = deduped_df.repartitionByRange(
        *([num_slices] if num_slices else []), *RECORD_KEYS, *_ORDER_COLUMNS
    )
    # Range boundaries come from sampling, so materialize the result to keep them stable.
    sliced_df = materialize(partitioned_df.withColumn("slice", F.spark_partition_id()))

    slice_window = Window.partitionBy(*RECORD_KEYS, "slice").orderBy(*_ORDER_COLUMNS)
    version = F.row_number().over(slice_window) + F.coalesce("earlier", F.lit(0))
    history_columns = {
        "version": version.cast("int"),
        "valid_from": F.col("revised_at"),
        "valid_to": F.coalesce(F.lead("revised_at").over(slice_window), "next_start"),
    }
    boundaries_df = materialize(_slice_boundaries(sliced_df))
    joined_df = join_null_safe(
        sliced_df, boundaries_df, (*RECORD_KEYS, "slice"), "left"
    )
    return joined_df.withColumns(history_columns).select(*REVISION_HISTORY.names)


def _slice_boundaries(sliced_df: DataFrame) -> DataFrame:
    """Return the `earlier` version count and `next_start` per slice for keys that may span slices."""
    # A key that continues from the previous slice is always the first key in its slice.
    first_keys_df = (
        sliced_df.groupBy("slice")
        .agg(F.min(F.struct(*RECORD_KEYS)).alias("first"))
        .select("first.*")
    )
    record_window = Window.partitionBy(*RECORD_KEYS).orderBy("slice")
    return (
        join_null_safe(sliced_df, materialize(first_keys_df), RECORD_KEYS, "left_semi")
        .groupBy(*RECORD_KEYS, "slice")
        .agg(F.count("*").alias("versions"), F.min("revised_at").alias("start"))
        .select(
            *RECORD_KEYS,
            "slice",
            (F.sum("versions").over(record_window) - F.col("versions")).alias(
                "earlier"
            ),
            F.lead("start").over(record_window).alias("next_start"),
        )
    )


def revisions_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the revisions in effect at `as_of`, to reproduce the release at that point in time."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return history_df.where((F.col("valid_from") <= as_of) & not_expired)
