"""Audits of the raw records."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.classifications import HEADING_DIGITS, HS92, SERIES_YEARS, WORLD
from tradeloom.functions.codes import heading_of
from tradeloom.functions.series import consecutive_run_id
from tradeloom.functions.values import known, total, total_or_zero
from tradeloom.operators.extraction import (
    Records,
    extract_all,
    has_partner,
    in_source_years,
    is_detail,
)
from tradeloom.operators.frames import union_with_label
from tradeloom.schemas import CODE, FILING_KEYS, FLOW_CELL_KEYS, RECORD_KEYS, VALUE


def extraction_ledger(
    records: Records, years: Collection[int] = SERIES_YEARS
) -> DataFrame:
    """Aggregate all raw rows by source, year and `fate` (`kept` or the first exclusion reason)."""
    labelled_by_source = {
        source: raw.withColumn(
            "fate",
            F.when(~in_source_years(source, years), "outside_years")
            .when(~is_detail(source), "other_level")
            .when(F.col("partner_iso").isNull(), "null_partner")
            .when(~has_partner(), "world_total")
            .otherwise("kept"),
        )
        for source, raw in records.items()
    }
    return (
        union_with_label(labelled_by_source)
        .groupBy("source", "year", "fate")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(CODE).isNull()).alias("null_codes"),
            F.count_if(known(VALUE).isNull()).alias("missing_values"),
            F.count_if(F.col(VALUE) < 0).alias("negative_values"),
            total(VALUE).alias(VALUE),
        )
    )


def find_duplicate_keys(records: Records) -> DataFrame:
    """Return record keys with multiple rows, which aggregations would sum together.

    `distinct_values` is 1 when the rows are exact duplicates.
    """
    per_value = (
        union_with_label(records)
        .groupBy(*RECORD_KEYS, known(VALUE).alias("reported"))
        .agg(total(VALUE).alias(VALUE), F.count("*").alias("row_count"))
    )
    per_key = per_value.groupBy(*RECORD_KEYS).agg(
        F.sum(VALUE).alias(VALUE),
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("distinct_values"),
    )
    return per_key.where(F.col("row_count") > 1)


def world_total_check(records: Records) -> DataFrame:
    """Reconcile each detail code's reported world total with the sum over partners (`gap_usd`)."""
    is_world = F.col("partner_iso") == WORLD
    return (
        union_with_label(
            {source: raw.where(is_detail(source)) for source, raw in records.items()}
        )
        .groupBy("source", "trade_flow", *FILING_KEYS, CODE)
        .agg(
            total(VALUE, is_world).alias("world_usd"),
            total_or_zero(VALUE, has_partner()).alias("partners_usd"),
            total_or_zero(VALUE, F.col("partner_iso").isNull()).alias(
                "null_partner_usd"
            ),
        )
        .where(F.col("world_usd").isNotNull())
        .withColumn("gap_usd", F.col("world_usd") - F.col("partners_usd"))
    )


def heading_total_check(
    hs92: DataFrame, years: Collection[int] = SERIES_YEARS
) -> DataFrame:
    """Reconcile each reported four-digit total with the sum of its six-digit rows (`gap_usd`)."""
    is_total_row = F.col("aggregate_level") == HEADING_DIGITS
    is_detail_row = is_detail(HS92.name)
    return (
        hs92.where(
            in_source_years(HS92.name, years)
            & has_partner()
            & (is_total_row | is_detail_row)
        )
        .withColumn(
            CODE, F.when(is_detail_row, heading_of(CODE)).otherwise(F.col(CODE))
        )
        .groupBy(*FLOW_CELL_KEYS)
        .agg(
            total(VALUE, is_total_row).alias("reported_usd"),
            total_or_zero(VALUE, is_detail_row).alias("detail_usd"),
            F.count_if(is_detail_row).alias("detail_rows"),
        )
        .where(F.col("reported_usd").isNotNull())
        .withColumn("gap_usd", F.col("reported_usd") - F.col("detail_usd"))
    )


def reporter_coverage(
    records: Records, years: Collection[int] = SERIES_YEARS
) -> DataFrame:
    """Return the ranges of consecutive reporting years per country and classification."""
    keys = ("source", "reporter_iso")
    previous_end = F.lag("last_year").over(
        Window.partitionBy(*keys).orderBy("first_year")
    )
    return (
        extract_all(records, years)
        .groupBy(*keys, "year")
        .count()
        .withColumn("run", consecutive_run_id(keys))
        .groupBy(*keys, "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("count").alias("row_count"),
        )
        .withColumn("gap_before", F.col("first_year") - previous_end - 1)
        .drop("run")
    )
