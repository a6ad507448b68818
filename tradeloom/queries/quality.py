"""Data quality and profiling queries for the inputs and the harmonisation step."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.classifications import CONVERTED_SOURCES, HS92
from tradeloom.operators.consolidation import provenance
from tradeloom.operators.extraction import extract_all
from tradeloom.quality import conversion, lookups, profiles, records
from tradeloom.queries import derived
from tradeloom.queries.facts import WITH_FACTS_SQL
from tradeloom.queries.harmonisation import (
    AMOUNT_SQL,
    IN_SOURCE_YEARS_SQL,
    IS_DETAIL_SQL,
    RAW_RECORDS_SQL,
    SOURCE_PROVENANCE_SQL,
    WITH_HARMONISATION_SQL,
)
from tradeloom.sources.inputs import Inputs


def extraction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise kept and dropped rows by source, year and reason, with data quality counts."""
    return records.extraction_ledger(Inputs(spark, folder).records())


EXTRACTION_AUDIT_SQL = f"""
SELECT source, year,
       CASE WHEN NOT ({IN_SOURCE_YEARS_SQL}) THEN 'outside_years'
            WHEN NOT ({IS_DETAIL_SQL}) THEN 'other_level'
            WHEN partner_iso IS NULL THEN 'null_partner'
            WHEN partner_iso = 'wld' THEN 'world_total'
            ELSE 'kept' END AS fate,
       count(*) AS row_count, count(*) - count(commodity_code) AS null_codes,
       count(*) FILTER (coalesce(isnan(trade_value_usd), true)) AS missing_values,
       count(*) FILTER (trade_value_usd < 0) AS negative_values,
       sum({AMOUNT_SQL}) AS trade_value_usd
FROM ({RAW_RECORDS_SQL}) GROUP BY ALL
"""


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the raw records, whose values would be silently summed."""
    return records.find_duplicate_keys(Inputs(spark, folder).records())


DUPLICATE_KEYS_SQL = f"""
SELECT * EXCLUDE (trade_value_usd), sum({AMOUNT_SQL}) AS trade_value_usd, count(*) AS row_count,
       count(DISTINCT coalesce(raw.trade_value_usd, 'NaN')) AS distinct_values
FROM ({RAW_RECORDS_SQL}) raw GROUP BY ALL HAVING count(*) > 1
"""


def world_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reported world totals with the sum over partners to find unattributed trade."""
    return records.world_total_check(Inputs(spark, folder).records())


WORLD_TOTAL_CHECK_SQL = f"""
WITH sums AS (
    SELECT source, trade_flow, year, reporter_iso, commodity_code,
           sum(if(partner_iso = 'wld', {AMOUNT_SQL}, 0)) AS world_usd,
           sum(if(partner_iso <> 'wld', {AMOUNT_SQL}, 0)) AS partners_usd,
           sum(if(partner_iso IS NULL, {AMOUNT_SQL}, 0)) AS null_partner_usd
    FROM ({RAW_RECORDS_SQL}) WHERE {IS_DETAIL_SQL}
    GROUP BY ALL HAVING bool_or(partner_iso = 'wld')
)
SELECT *, world_usd - partners_usd AS gap_usd FROM sums
"""


def heading_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reported four-digit totals with the sum of their six-digit detail rows."""
    return records.heading_total_check(Inputs(spark, folder).raw(HS92.name))


HEADING_TOTAL_CHECK_SQL = f"""
WITH levels AS (
    SELECT aggregate_level, sum({AMOUNT_SQL}) AS amount, count(*) AS row_count,
           struct_pack(trade_flow, year, reporter_iso, partner_iso, commodity_code :=
                       if(aggregate_level = 6, left(commodity_code, 4), commodity_code)) AS cell
    FROM trade_hs92 WHERE year BETWEEN 1988 AND 2020 AND partner_iso <> 'wld' GROUP BY ALL
)
SELECT unnest(cell), reported.amount AS reported_usd, coalesce(detail.amount, 0) AS detail_usd,
       coalesce(detail.row_count, 0) AS detail_rows, reported_usd - detail_usd AS gap_usd
FROM (FROM levels WHERE aggregate_level = 4) reported
LEFT JOIN (FROM levels WHERE aggregate_level = 6) detail USING (cell)
"""


def reporter_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of consecutive reporting years for each country and classification."""
    return records.reporter_coverage(Inputs(spark, folder).records())


REPORTER_COVERAGE_SQL = f"""
{WITH_HARMONISATION_SQL},
runs AS (
    SELECT source, reporter_iso, min(year) AS first_year, max(year) AS last_year,
           count(*) AS row_count
    FROM (SELECT *, dense_rank() OVER (PARTITION BY source, reporter_iso ORDER BY year) AS position
          FROM detail)
    GROUP BY source, reporter_iso, year - position
)
SELECT *, first_year - 1 - lag(last_year) OVER (
           PARTITION BY source, reporter_iso ORDER BY first_year) AS gap_before
FROM runs
"""


def conversion_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target HS92 code, conversion route and trade value for each traded SITC code."""
    inputs = Inputs(spark, folder)
    return conversion.conversion_routes(
        inputs.records(CONVERTED_SOURCES), inputs.correlation()
    )


CONVERSION_ROUTES_SQL = f"""
{WITH_HARMONISATION_SQL}
SELECT source, year, commodity_code,
       CASE WHEN hs92_code = '999999' THEN 'catch_all'
            WHEN commodity_code IS NULL OR sitc2_code IS NULL THEN 'null_key'
            ELSE 'listed' END AS route,
       hs92_code, count(*) AS row_count, sum(amount) AS trade_value_usd
FROM recoded WHERE source <> 'hs92' GROUP BY ALL
"""


def unmapped_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Return trade that is mapped to the catch-all code or converted via a null join key."""
    return conversion.unmapped_trade(conversion_routes(spark, folder))


UNMAPPED_TRADE_SQL = f"SELECT * FROM ({CONVERSION_ROUTES_SQL}) WHERE route <> 'listed'"


def conversion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and unmapped row counts and trade values per SITC source and year."""
    return conversion.conversion_losses(conversion_routes(spark, folder))


CONVERSION_LOSSES_SQL = f"""
{WITH_HARMONISATION_SQL}
SELECT source, year, count(*) AS row_count,
       count(*) FILTER (hs92_code = '999999') AS catch_all_rows,
       sum(amount) AS trade_value_usd, sum(if(hs92_code = '999999', amount, 0)) AS catch_all_usd
FROM recoded WHERE source <> 'hs92' GROUP BY ALL
"""


def conversion_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure trade in SITC codes that have multiple candidate headings or map outside them."""
    inputs = Inputs(spark, folder)
    routes = conversion.conversion_routes(
        inputs.records(CONVERTED_SOURCES), inputs.correlation()
    )
    return conversion.conversion_ambiguity(routes, inputs.correlation())


CONVERSION_AMBIGUITY_SQL = f"""
{WITH_HARMONISATION_SQL},
chosen AS (
    SELECT source, commodity_code, left(hs92_code, 4) AS chosen_heading, sum(amount) AS amount
    FROM recoded WHERE source <> 'hs92' AND commodity_code IS NOT NULL GROUP BY ALL
),
listed AS (
    SELECT source, commodity_code, list(DISTINCT left(hs92, 4)) AS candidates
    FROM (SELECT 'sitc1' AS source, sitc1 AS commodity_code, hs92 FROM product_correlation
          UNION ALL SELECT 'sitc2', sitc2, hs92 FROM product_correlation)
    WHERE hs92 IS NOT NULL GROUP BY ALL
)
SELECT source, commodity_code, chosen_heading, coalesce(len(candidates), 0)::INT AS candidate_count,
       coalesce(list_contains(candidates, chosen_heading), false) AS chosen_is_candidate,
       amount AS trade_value_usd
FROM chosen LEFT JOIN listed USING (source, commodity_code)
"""


def classification_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find where a series changes source classification and measure the year-over-year jump."""
    return conversion.classification_breaks(
        provenance(derived.heading_rows(Inputs(spark, folder)))
    )


CLASSIFICATION_BREAKS_SQL = f"""
WITH cells AS ({SOURCE_PROVENANCE_SQL})
SELECT trade_flow, now.year, reporter_iso, partner_iso, now.commodity_code,
       earlier.winner AS previous_source, now.winner AS source,
       earlier.trade_value_usd AS previous_usd, now.trade_value_usd,
       CASE WHEN previous_usd > 0 THEN now.trade_value_usd / previous_usd END AS jump_ratio
FROM cells now JOIN cells earlier USING (trade_flow, reporter_iso, partner_iso)
WHERE earlier.year = now.year - 1 AND earlier.winner <> now.winner
  AND earlier.commodity_code IS NOT DISTINCT FROM now.commodity_code
"""


def lookup_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate dimension keys, incomplete headings and fact codes with no dimension row."""
    inputs = Inputs(spark, folder)
    lookup_tables = inputs.product_codes(), inputs.product_names(), inputs.countries()
    return lookups.lookup_integrity(derived.fact(inputs, "yrpc"), *lookup_tables)


LOOKUP_INTEGRITY_SQL = f"""
{WITH_FACTS_SQL},
codes AS (SELECT code FROM product_codes WHERE classification = 'H0' AND code IS NOT NULL),
headings AS (SELECT DISTINCT code FROM codes WHERE length(code) = 4)
SELECT 'repeated_code' AS finding, code, count(*) AS row_count
FROM codes GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'repeated_name', hs, count(*)
FROM hs_product_names GROUP BY hs HAVING count(hs) > 1
UNION ALL SELECT 'no_chapter', code, 1
FROM headings WHERE left(code, 2) NOT IN (SELECT code FROM codes)
UNION ALL SELECT 'no_community', code, 1
FROM headings ANTI JOIN hs_product_names ON hs = code AND group_id IS NOT NULL
UNION ALL SELECT 'unlisted_heading', commodity_code, count(*)
FROM yrpc ANTI JOIN headings ON code = commodity_code GROUP BY commodity_code
UNION ALL SELECT 'unlisted_reporter', reporter_iso, count(*)
FROM yrpc ANTI JOIN countries ON country_iso = reporter_iso GROUP BY reporter_iso
UNION ALL SELECT 'unlisted_partner', partner_iso, count(*)
FROM yrpc ANTI JOIN countries ON country_iso = partner_iso GROUP BY partner_iso
"""


def approx_distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct trade links in each source, per year and overall."""
    return profiles.distinct_links(extract_all(Inputs(spark, folder).records()))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and upper quantiles of record values to detect threshold or unit changes."""
    return profiles.value_quantiles(extract_all(Inputs(spark, folder).records()))


def approx_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pairwise cell overlap between sources to assess the coverage older sources add."""
    return profiles.source_overlap(derived.heading_rows(Inputs(spark, folder)))


def heavy_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Return country pairs that account for at least 0.2% of a year's reported HS92 exports."""
    return profiles.heavy_corridors(Inputs(spark, folder).raw(HS92.name))


HEAVY_CORRIDORS_SQL = f"""
{WITH_HARMONISATION_SQL},
corridors AS (
    SELECT year, reporter_iso, partner_iso, sum(amount) AS estimate_usd
    FROM recoded WHERE source = 'hs92' AND trade_flow = 'export' AND amount > 0 GROUP BY ALL
)
SELECT *, sum(estimate_usd) OVER (PARTITION BY year) AS year_total_usd
FROM corridors QUALIFY 500 * estimate_usd >= year_total_usd
"""
