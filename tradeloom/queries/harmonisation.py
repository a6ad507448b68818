"""Queries that harmonise three product classifications into a single series."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.classifications import ERA_RULES, HS92, SITC1, SITC2
from tradeloom.operators import consolidation, conversion
from tradeloom.operators.extraction import extract, extract_all
from tradeloom.operators.frames import union_with_label
from tradeloom.plans.harmonisation import harmonise, stage_sources, write_six_digit
from tradeloom.queries import derived
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import create_scratch_outputs


def resolve_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each source code to a single target code for each conversion step."""
    return conversion.resolve_hops(Inputs(spark, folder).correlation())


FIRST_HOP_SQL = """
SELECT DISTINCT ON (sitc1) sitc1 AS source_code, sitc2 AS target_code
FROM product_correlation ORDER BY sitc2 NULLS LAST
"""
SECOND_HOP_SQL = """
SELECT DISTINCT ON (sitc2) sitc2 AS source_code, hs92 AS target_code
FROM product_correlation ORDER BY hs92 NULLS LAST
"""
RESOLVE_CONCORDANCE_SQL = f"""
SELECT 'sitc1_to_sitc2' AS hop, * FROM ({FIRST_HOP_SQL})
UNION ALL SELECT 'sitc2_to_hs92', * FROM ({SECOND_HOP_SQL})
"""


def extract_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw bilateral detail records within each source's year range."""
    return extract_all(Inputs(spark, folder).records())


RAW_RECORDS_SQL = """
SELECT 'hs92' AS source, * FROM trade_hs92
UNION ALL BY NAME SELECT 'sitc1' AS source, * FROM trade_sitc1
UNION ALL BY NAME SELECT 'sitc2' AS source, * FROM trade_sitc2
"""
AMOUNT_SQL = "CASE WHEN NOT isnan(trade_value_usd) THEN trade_value_usd ELSE 0 END"
IN_SOURCE_YEARS_SQL = """
year BETWEEN CASE source WHEN 'hs92' THEN 1988 WHEN 'sitc2' THEN 1976 ELSE 1962 END AND 2020
"""
IS_DETAIL_SQL = "aggregate_level = CASE source WHEN 'hs92' THEN 6 ELSE 5 END"

# CTEs for the harmonisation steps. Requires a preceding CTE named `records`.
HARMONISATION_STEPS_SQL = f"""
detail AS (
    SELECT * FROM records WHERE {IN_SOURCE_YEARS_SQL} AND {IS_DETAIL_SQL} AND partner_iso <> 'wld'
),
after_first_hop AS (
    SELECT detail.*, {AMOUNT_SQL} AS amount,
           CASE source WHEN 'sitc1' THEN target_code ELSE commodity_code END AS sitc2_code
    FROM detail LEFT JOIN ({FIRST_HOP_SQL}) ON commodity_code IS NOT DISTINCT FROM source_code
),
recoded AS (
    SELECT after_first_hop.*,
           CASE source WHEN 'hs92' THEN commodity_code
                       ELSE coalesce(target_code, '999999') END AS hs92_code
    FROM after_first_hop LEFT JOIN ({SECOND_HOP_SQL}) ON sitc2_code IS NOT DISTINCT FROM source_code
),
staged AS (
    SELECT source, 4 AS aggregate_level, trade_flow, year, reporter_iso, partner_iso,
           left(hs92_code, 4) AS commodity_code, sum(amount) AS trade_value_usd
    FROM recoded GROUP BY ALL
),
consolidated AS (
    SELECT * EXCLUDE (source, trade_value_usd), max(trade_value_usd) AS trade_value_usd
    FROM staged GROUP BY ALL
)
"""
WITH_HARMONISATION_SQL = (
    f"WITH records AS ({RAW_RECORDS_SQL}), {HARMONISATION_STEPS_SQL}"
)
EXTRACT_SOURCE_SQL = f"{WITH_HARMONISATION_SQL} SELECT * FROM detail"


def rollup_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return four-digit HS92 totals per source, before consolidation selects the maximum."""
    inputs = Inputs(spark, folder)
    recoded_dfs = conversion.recode_all(inputs.records(), inputs.correlation())
    return union_with_label(
        {source: conversion.roll_up(df) for source, df in recoded_dfs.items()}
    )


ROLLUP_CODES_SQL = f"{WITH_HARMONISATION_SQL} SELECT * FROM staged"


def rollup_hs92(spark: SparkSession, folder: str) -> DataFrame:
    """Write the native HS92 detail records and their four-digit totals, and return the totals."""
    inputs = Inputs(spark, folder)
    outputs = create_scratch_outputs(spark)
    stage_sources(inputs.records([HS92.name]), None, outputs)
    return outputs.staged(HS92.name).scan()


ROLLUP_HS92_SQL = (
    f"SELECT * EXCLUDE (source) FROM ({ROLLUP_CODES_SQL}) WHERE source = 'hs92'"
)


def six_digit_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the unconsolidated six-digit HS92 rows from all sources."""
    inputs = Inputs(spark, folder)
    outputs = create_scratch_outputs(spark)
    write_six_digit(
        conversion.recode_all(inputs.records(), inputs.correlation()), outputs
    )
    return outputs.six_digit_trade().scan()


SIX_DIGIT_TRADE_SQL = f"""
{WITH_HARMONISATION_SQL}
SELECT * FROM detail WHERE source = 'hs92'
UNION ALL BY NAME
SELECT source, 6 AS aggregate_level, trade_flow, year, reporter_iso, partner_iso,
       hs92_code AS commodity_code, sum(amount) AS trade_value_usd
FROM recoded WHERE source <> 'hs92' GROUP BY ALL
"""


def convert_sitc2(spark: SparkSession, folder: str) -> DataFrame:
    """Write SITC2 trade recoded to HS92 at six and four digits, and return the six-digit rows."""
    return _stage_converted(Inputs(spark, folder), SITC2.name)


CONVERT_SITC2_SQL = (
    f"SELECT * EXCLUDE (source) FROM ({SIX_DIGIT_TRADE_SQL}) WHERE source = 'sitc2'"
)


def convert_sitc1(spark: SparkSession, folder: str) -> DataFrame:
    """Convert SITC1 trade to HS92 via SITC2, with the same outputs as `convert_sitc2`."""
    return _stage_converted(Inputs(spark, folder), SITC1.name)


CONVERT_SITC1_SQL = (
    f"SELECT * EXCLUDE (source) FROM ({SIX_DIGIT_TRADE_SQL}) WHERE source = 'sitc1'"
)


def _stage_converted(inputs: Inputs, source: str) -> DataFrame:
    outputs = create_scratch_outputs(inputs.spark)
    stage_sources(inputs.records([source]), inputs.correlation(), outputs)
    return outputs.six_digit_trade().part(source).scan()


def convert_sitc1_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Convert SITC1 to HS92 without null-safe joins, so unmapped codes never match a product."""
    inputs = Inputs(spark, folder)
    detail_df = extract(inputs.raw(SITC1.name), SITC1.name)
    return conversion.convert(
        detail_df, inputs.correlation(), SITC1.name, match_nulls=False
    )


CONVERT_SITC1_STRICT_SQL = f"""
{WITH_HARMONISATION_SQL}
SELECT 6 AS aggregate_level, trade_flow, year, reporter_iso, partner_iso,
       coalesce(second_hop.target_code, '999999') AS commodity_code,
       sum({AMOUNT_SQL}) AS trade_value_usd
FROM detail
LEFT JOIN ({FIRST_HOP_SQL}) first_hop ON detail.commodity_code = first_hop.source_code
LEFT JOIN ({SECOND_HOP_SQL}) second_hop ON first_hop.target_code = second_hop.source_code
WHERE source = 'sitc1' GROUP BY ALL
"""


def consolidated_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full harmonisation job and return the stored four-digit series."""
    inputs = Inputs(spark, folder)
    outputs = create_scratch_outputs(spark)
    harmonise(inputs, outputs)
    return outputs.consolidated_trade().scan()


def consolidate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four-digit series in a single shuffle, without writing any tables."""
    return derived.consolidated(Inputs(spark, folder))


CONSOLIDATED_TRADE_SQL = f"{WITH_HARMONISATION_SQL} SELECT * FROM consolidated"


def consolidated_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Run the harmonisation job with one classification per era, and return the stored series."""
    outputs = create_scratch_outputs(spark)
    harmonise(Inputs(spark, folder), outputs, rules=ERA_RULES)
    return outputs.consolidated_trade().scan()


CONSOLIDATED_BY_ERA_SQL = f"""
SELECT * EXCLUDE (source) FROM ({ROLLUP_CODES_SQL})
WHERE source = CASE WHEN year <= 1975 THEN 'sitc1' WHEN year <= 1987 THEN 'sitc2' ELSE 'hs92' END
"""


def source_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each classification's value per key, and the source of the published value."""
    return consolidation.provenance(derived.heading_rows(Inputs(spark, folder)))


SOURCE_PROVENANCE_SQL = f"""
{WITH_HARMONISATION_SQL}
SELECT trade_flow, year, reporter_iso, partner_iso, commodity_code,
       max(s.trade_value_usd) FILTER (source = 'hs92') AS hs92_usd,
       max(s.trade_value_usd) FILTER (source = 'sitc2') AS sitc2_usd,
       max(s.trade_value_usd) FILTER (source = 'sitc1') AS sitc1_usd,
       count(*)::INT AS source_count,
       first(source ORDER BY s.trade_value_usd DESC,
                             list_position(['hs92', 'sitc2', 'sitc1'], source)) AS winner,
       max(s.trade_value_usd) AS trade_value_usd
FROM staged s GROUP BY ALL
"""


def consolidate_chapters(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate at the two-digit level and report the excess from four-digit consolidation."""
    return consolidation.consolidate_chapters(
        derived.heading_rows(Inputs(spark, folder))
    )


CONSOLIDATE_CHAPTERS_SQL = f"""
{WITH_HARMONISATION_SQL},
chapter_sums AS (
    SELECT source, trade_flow, year, reporter_iso, partner_iso,
           left(commodity_code, 2) AS chapter_code, sum(trade_value_usd) AS amount
    FROM (FROM staged UNION ALL BY NAME FROM consolidated) GROUP BY ALL
),
chapters AS (
    SELECT * EXCLUDE (source, amount),
           max(amount) FILTER (source IS NOT NULL) AS trade_value_usd,
           max(amount) FILTER (source IS NULL) AS headings_usd
    FROM chapter_sums GROUP BY ALL
)
SELECT *, headings_usd - trade_value_usd AS excess_usd FROM chapters
"""
