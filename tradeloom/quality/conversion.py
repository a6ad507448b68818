"""Audits of the HS92 conversion and of series breaks between classifications."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import CATCH_ALL, SERIES_YEARS
from tradeloom.functions.codes import heading_of
from tradeloom.functions.series import year_window
from tradeloom.functions.values import total, total_or_zero
from tradeloom.operators.conversion import map_to_hs92
from tradeloom.operators.extraction import Records, extract
from tradeloom.operators.frames import union_with_label
from tradeloom.schemas import CODE, FLOW_CELL_KEYS, FLOW_LINK_KEYS, VALUE


def conversion_routes(
    records: Records, correlation: DataFrame, years: Collection[int] = SERIES_YEARS
) -> DataFrame:
    """Return trade totals, the mapped HS92 code and the `route` per SITC source, year and code.

    The route is `catch_all`, `null_key` (matched on a null join key in a mapping step) or `listed`.
    """
    mapped_by_source = {}
    for source, raw in records.items():
        by_code = extract(raw, source, years).groupBy("year", CODE)
        code_totals = by_code.agg(
            F.count("*").alias("row_count"), total(VALUE).alias(VALUE)
        )
        mapped_by_source[source] = map_to_hs92(code_totals, correlation, source)
    route = (
        F.when(F.col("hs92_code") == CATCH_ALL, "catch_all")
        .when(F.col("via_null_key"), "null_key")
        .otherwise("listed")
    )
    return union_with_label(mapped_by_source).select(
        "source", "year", CODE, route.alias("route"), "hs92_code", "row_count", VALUE
    )


def unmapped_trade(routes: DataFrame) -> DataFrame:
    """Filter `conversion_routes` to codes mapped to the catch-all or through a null join key."""
    return routes.where(F.col("route") != "listed")


def conversion_losses(routes: DataFrame) -> DataFrame:
    """Return total and catch-all row counts and trade values per source and year."""
    is_catch_all = F.col("route") == "catch_all"
    return routes.groupBy("source", "year").agg(
        F.sum("row_count").alias("row_count"),
        total_or_zero("row_count", is_catch_all).alias("catch_all_rows"),
        F.sum(VALUE).alias(VALUE),
        total_or_zero(VALUE, is_catch_all).alias("catch_all_usd"),
    )


def conversion_ambiguity(routes: DataFrame, correlation: DataFrame) -> DataFrame:
    """Compare each traded SITC code's chosen heading with its candidates in `correlation`."""
    chosen = (
        routes.where(F.col(CODE).isNotNull())
        .groupBy("source", CODE, heading_of("hs92_code").alias("chosen_heading"))
        .agg(F.sum(VALUE).alias(VALUE))
    )
    candidates = (
        correlation.select("sitc1", "sitc2", heading_of("hs92").alias("candidate"))
        .unpivot("candidate", None, "source", CODE)
        .dropna()
        .distinct()
    )
    is_chosen = F.col("candidate").eqNullSafe(F.col("chosen_heading"))
    return (
        chosen.join(candidates, ["source", CODE], "left")
        .groupBy("source", CODE, "chosen_heading")
        .agg(
            F.count("candidate").cast("int").alias("candidate_count"),
            F.bool_or(is_chosen).alias("chosen_is_candidate"),
            F.max(VALUE).alias(VALUE),
        )
    )


def classification_breaks(provenance: DataFrame) -> DataFrame:
    """Return cells whose source changed from the previous year in the same series."""
    window = year_window(FLOW_LINK_KEYS)
    is_consecutive_year = F.lag("year").over(window) == F.col("year") - 1
    with_previous = provenance.select(
        *FLOW_CELL_KEYS,
        F.when(is_consecutive_year, F.lag("winner").over(window)).alias(
            "previous_source"
        ),
        F.col("winner").alias("source"),
        F.lag(VALUE).over(window).alias("previous_usd"),
        VALUE,
    )
    previous_usd = F.col("previous_usd")
    source_changes = with_previous.where(F.col("source") != F.col("previous_source"))
    return source_changes.withColumn(
        "jump_ratio", F.when(previous_usd > 0, F.col(VALUE) / previous_usd)
    )
