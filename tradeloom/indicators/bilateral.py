"""Bilateral trade indicators for countries and continents, including mirror statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.codes import is_product
from tradeloom.functions.values import turnover
from tradeloom.operators.totals import filings, measure_sums
from tradeloom.schemas import CODE, EXPORTS, FILING_KEYS, IMPORTS

UNKNOWN_CONTINENT = "unknown"


def continent_flows(yrp: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Aggregate yearly trade between continents. A null continent marks a subtotal over that side."""
    continent_cols = {
        "reporter_iso": "reporter_continent",
        "partner_iso": "partner_continent",
    }
    enriched_df = yrp
    for country_col, continent_col in continent_cols.items():
        lookup_df = countries_df.select("country_iso", "continent").toDF(
            country_col, continent_col
        )
        enriched_df = enriched_df.join(lookup_df, country_col, "left").fillna(
            {continent_col: UNKNOWN_CONTINENT}
        )
    keys = ("year", *continent_cols.values())
    pairs_df = enriched_df.groupBy(*keys).agg(*measure_sums())
    grouping_sets = [
        keys,
        *[("year", continent_col) for continent_col in continent_cols.values()],
        ("year",),
    ]
    return pairs_df.groupingSets(grouping_sets, *keys).agg(*measure_sums())


def intra_industry_trade(yrpc: DataFrame) -> DataFrame:
    """Compute the Grubel-Lloyd index: each country pair's share of two-way trade within headings."""
    matched_value = F.least(EXPORTS, IMPORTS)
    return (
        yrpc.where(is_product(CODE))
        .groupBy(*FILING_KEYS, "partner_iso")
        .agg(
            F.sum(turnover()).alias("total_usd"),
            F.sum(2 * matched_value).alias("two_way_usd"),
            F.count_if(matched_value > 0).alias("two_way_headings"),
        )
        .withColumn("two_way_share", F.col("two_way_usd") / F.col("total_usd"))
    )


def mirror_discrepancies(yrpc: DataFrame) -> DataFrame:
    """Compare exporter- and importer-reported values where both countries reported that year."""
    exported = F.col("exported_usd")
    imported = F.col("imported_usd")
    flows_df = mirrored_flows(_filter_by_partner_reporting(yrpc, "left_semi"))
    return flows_df.withColumn(
        "relative_gap", (imported - exported) / (imported + exported)
    )


def mirrored_flows(yrpc: DataFrame) -> DataFrame:
    """Return each bilateral flow with the exporter's and importer's values, using 0 if unreported."""
    reporter = F.col("reporter_iso")
    partner = F.col("partner_iso")
    zero = F.lit(0)
    exported = F.col("exported_usd")
    imported = F.col("imported_usd")

    def build_flow_struct(*values: Column) -> Column:
        field_names = ("exporter_iso", "importer_iso", "exported_usd", "imported_usd")
        return F.struct(
            *[value.alias(name) for value, name in zip(values, field_names)]
        )

    flow_structs = F.array(
        build_flow_struct(reporter, partner, F.col(EXPORTS), zero),
        build_flow_struct(partner, reporter, zero, F.col(IMPORTS)),
    )
    return (
        yrpc.where(reporter != partner)
        .select("year", CODE, F.inline(flow_structs))
        .where(exported + imported > 0)
        .groupBy("year", "exporter_iso", "importer_iso", CODE)
        .agg(
            F.sum(exported).alias("exported_usd"), F.sum(imported).alias("imported_usd")
        )
    )


def mirror_nonreporters(yrpc: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Estimate trade from partner data for listed countries that did not report in a given year."""
    return (
        _filter_by_partner_reporting(yrpc, "left_anti")
        .withColumnRenamed("partner_iso", "country_iso")
        .join(countries_df, "country_iso", "left_semi")
        .groupBy("year", "country_iso", CODE)
        .agg(
            F.sum(IMPORTS).alias(EXPORTS),
            F.sum(EXPORTS).alias(IMPORTS),
            F.count("*").alias("reporter_count"),
        )
    )


def _filter_by_partner_reporting(yrpc: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) rows whose partner also reported that year."""
    reporting_partners_df = filings(yrpc).withColumnRenamed(
        "reporter_iso", "partner_iso"
    )
    return yrpc.join(reporting_partners_df, ["year", "partner_iso"], how)
