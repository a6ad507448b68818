"""Queries for net trade and its aggregated fact tables."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.classifications import HS92
from tradeloom.functions import values
from tradeloom.operators import netting
from tradeloom.operators.consolidation import largest_source_sum
from tradeloom.operators.extraction import extract
from tradeloom.operators.totals import label_headings, union_facts
from tradeloom.plans.rebuild import collect_table_stats, publish_manifest, rebuild
from tradeloom.plans.summary import read_facts, summarise
from tradeloom.queries import derived
from tradeloom.queries.dimensions import (
    COMMODITIES_SHORTNAMES_SQL,
    COMMODITIES_SQL,
    COMMUNITIES_SQL,
)
from tradeloom.queries.harmonisation import (
    AMOUNT_SQL,
    CONSOLIDATED_TRADE_SQL,
    EXTRACT_SOURCE_SQL,
    ROLLUP_CODES_SQL,
    SIX_DIGIT_TRADE_SQL,
    WITH_HARMONISATION_SQL,
)
from tradeloom.schemas import MEASURES
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import create_scratch_outputs


def net_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross, re-export/re-import and net values, including rows that are not published."""
    return netting.net_flows(
        derived.heading_rows(Inputs(spark, folder)), largest_source_sum
    )


# CTEs for the netting steps. Requires a preceding CTE named `consolidated`.
NETTING_STEPS_SQL = """
flows AS (
    SELECT trade_flow, struct_pack(year, reporter_iso, partner_iso, commodity_code) AS cell,
           trade_value_usd AS amount
    FROM consolidated
),
gross AS (
    SELECT trade_flow AS direction, cell, amount AS gross_usd
    FROM flows WHERE trade_flow IN ('export', 'import')
),
reflows AS (
    SELECT trade_flow[4:] AS direction, cell, amount AS reflow_usd
    FROM flows WHERE trade_flow IN ('re-export', 're-import')
),
netted AS (
    SELECT direction, unnest(cell), gross_usd, reflow_usd,
           gross_usd - least(gross_usd, coalesce(reflow_usd, 0)) AS net_usd
    FROM gross FULL JOIN reflows USING (direction, cell)
),
yrpc AS (
    SELECT year, reporter_iso, partner_iso, commodity_code,
           coalesce(sum(net_usd) FILTER (direction = 'export'), 0) AS trade_value_usd_exp,
           coalesce(sum(net_usd) FILTER (direction = 'import'), 0) AS trade_value_usd_imp
    FROM netted GROUP BY ALL HAVING sum(net_usd) > 0
)
"""
MEASURE_SUMS_SQL = """
sum(trade_value_usd_exp) AS trade_value_usd_exp, sum(trade_value_usd_imp) AS trade_value_usd_imp
"""
# CTEs for the basic aggregates. Requires a preceding CTE named `yrpc`.
TOTALS_STEPS_SQL = f"""
yrp AS (SELECT year, reporter_iso, partner_iso, {MEASURE_SUMS_SQL} FROM yrpc GROUP BY ALL),
yrc AS (SELECT year, reporter_iso, commodity_code, {MEASURE_SUMS_SQL} FROM yrpc GROUP BY ALL),
yr AS (SELECT year, reporter_iso, {MEASURE_SUMS_SQL} FROM yrpc GROUP BY ALL),
yc AS (SELECT year, commodity_code, {MEASURE_SUMS_SQL} FROM yrpc GROUP BY ALL)
"""
WITH_FACTS_SQL = f"{WITH_HARMONISATION_SQL}, {NETTING_STEPS_SQL}, {TOTALS_STEPS_SQL}"
NET_FLOWS_SQL = f"""
{WITH_FACTS_SQL}
SELECT *, CASE WHEN gross_usd IS NULL THEN 'orphan'
               WHEN gross_usd - coalesce(reflow_usd, 0) < 0 THEN 'floored'
               WHEN reflow_usd IS NOT NULL THEN 'netted'
               ELSE 'plain' END AS outcome
FROM netted
"""


def net_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return exports minus re-exports, floored at 0, for each key with an export record."""
    headings_df = derived.heading_rows(Inputs(spark, folder))
    return netting.net_by_direction(headings_df, "export", largest_source_sum)


NET_EXPORTS_SQL = f"""
{WITH_FACTS_SQL}
SELECT year, reporter_iso, partner_iso, commodity_code, net_usd AS trade_value_usd
FROM netted WHERE direction = 'export' AND gross_usd IS NOT NULL
"""


def net_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Return imports minus re-imports, floored at 0, for each key with an import record."""
    headings_df = derived.heading_rows(Inputs(spark, folder))
    return netting.net_by_direction(headings_df, "import", largest_source_sum)


NET_IMPORTS_SQL = f"""
{WITH_FACTS_SQL}
SELECT year, reporter_iso, partner_iso, commodity_code, net_usd AS trade_value_usd
FROM netted WHERE direction = 'import' AND gross_usd IS NOT NULL
"""


def net_trade_six_digit(spark: SparkSession, folder: str) -> DataFrame:
    """Return net exports and imports at the six-digit level, using only the native HS92 source."""
    return netting.net_trade(extract(Inputs(spark, folder).raw(HS92.name), HS92.name))


NET_TRADE_SIX_DIGIT_SQL = f"""
WITH native AS (SELECT * FROM ({EXTRACT_SOURCE_SQL}) WHERE source = 'hs92'),
consolidated AS (
    SELECT * EXCLUDE (trade_value_usd), sum({AMOUNT_SQL}) AS trade_value_usd
    FROM native GROUP BY ALL
),
{NETTING_STEPS_SQL}
SELECT * FROM yrpc
"""


def _publish(inputs: Inputs, name: str) -> DataFrame:
    return (
        create_scratch_outputs(inputs.spark)
        .fact(name)
        .write(derived.fact(inputs, name))
        .read()
    )


def yrpc(spark: SparkSession, folder: str) -> DataFrame:
    """Publish net exports and net imports per year, reporter, partner and heading."""
    return _publish(Inputs(spark, folder), "yrpc")


YRPC_SQL = f"{WITH_FACTS_SQL} SELECT * FROM yrpc"


def yrp(spark: SparkSession, folder: str) -> DataFrame:
    """Publish net trade per year, reporter and partner."""
    return _publish(Inputs(spark, folder), "yrp")


YRP_SQL = f"{WITH_FACTS_SQL} SELECT * FROM yrp"


def yrc(spark: SparkSession, folder: str) -> DataFrame:
    """Publish net trade per year, reporter and heading."""
    return _publish(Inputs(spark, folder), "yrc")


YRC_SQL = f"{WITH_FACTS_SQL} SELECT * FROM yrc"


def yr(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each country's net exports and imports per year."""
    return _publish(Inputs(spark, folder), "yr")


YR_SQL = f"{WITH_FACTS_SQL} SELECT * FROM yr"


def yc(spark: SparkSession, folder: str) -> DataFrame:
    """Publish global net trade per year and heading."""
    return _publish(Inputs(spark, folder), "yc")


YC_SQL = f"{WITH_FACTS_SQL} SELECT * FROM yc"


def yr_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Publish net trade per year, reporter and chapter (null for unmatched headings)."""
    return _publish(Inputs(spark, folder), "yr_groups")


YR_GROUPS_SQL = f"""
SELECT year, reporter_iso, group_code, {MEASURE_SUMS_SQL}
FROM ({YRC_SQL}) LEFT JOIN ({COMMODITIES_SQL}) USING (commodity_code) GROUP BY ALL
"""


def yr_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish net trade per year, reporter and product community (null for unmatched headings)."""
    return _publish(Inputs(spark, folder), "yr_communities")


YR_COMMUNITIES_SQL = f"""
SELECT year, reporter_iso, community_code, {MEASURE_SUMS_SQL}
FROM ({YRC_SQL}) LEFT JOIN ({COMMUNITIES_SQL}) USING (commodity_code) GROUP BY ALL
"""


def zero_to_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return `yrpc` with zero measures replaced by nulls so charts and averages skip them."""
    measure_exprs = {measure: values.zero_to_missing(measure) for measure in MEASURES}
    return derived.fact(Inputs(spark, folder), "yrpc").withColumns(measure_exprs)


ZERO_TO_MISSING_SQL = f"""
SELECT * REPLACE (nullif(trade_value_usd_exp, 0) AS trade_value_usd_exp,
                  nullif(trade_value_usd_imp, 0) AS trade_value_usd_imp)
FROM ({YRPC_SQL})
"""


def labelled_product_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalise `yrc` for dashboards, adding turnover, names, chapter and community."""
    inputs = Inputs(spark, folder)
    dimension_dfs = [
        derived.dimension(inputs, name) for name in ("commodities", "communities")
    ]
    return label_headings(derived.fact(inputs, "yrc"), *dimension_dfs)


LABELLED_PRODUCT_TRADE_SQL = f"""
SELECT *
FROM (SELECT *, trade_value_usd_exp + trade_value_usd_imp AS turnover_usd FROM ({YRC_SQL}))
LEFT JOIN ({COMMODITIES_SQL}) USING (commodity_code)
LEFT JOIN ({COMMUNITIES_SQL}) USING (commodity_code)
"""


def summary_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the consolidated table, run the summary job, and union the resulting fact tables."""
    inputs = Inputs(spark, folder)
    outputs = create_scratch_outputs(spark)
    outputs.consolidated_trade().write(derived.consolidated(inputs))
    summarise(inputs, outputs)
    return union_facts(read_facts(outputs))


SUMMARY_TABLES_SQL = f"""
SELECT table_name, year, reporter_iso, partner_iso,
       coalesce(commodity_code, group_code, community_code) AS code,
       trade_value_usd_exp, trade_value_usd_imp
FROM (
    SELECT 'yrpc' AS table_name, * FROM ({YRPC_SQL})
    UNION ALL BY NAME SELECT 'yrp' AS table_name, * FROM ({YRP_SQL})
    UNION ALL BY NAME SELECT 'yrc' AS table_name, * FROM ({YRC_SQL})
    UNION ALL BY NAME SELECT 'yr' AS table_name, * FROM ({YR_SQL})
    UNION ALL BY NAME SELECT 'yc' AS table_name, * FROM ({YC_SQL})
    UNION ALL BY NAME SELECT 'yr_groups' AS table_name, * FROM ({YR_GROUPS_SQL})
    UNION ALL BY NAME SELECT 'yr_communities' AS table_name, * FROM ({YR_COMMUNITIES_SQL})
)
"""


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full release and return row counts and USD totals for its 16 tables."""
    inputs = Inputs(spark, folder)
    outputs = create_scratch_outputs(spark)
    rebuild(inputs, outputs)
    return collect_table_stats(outputs)


FULL_REBUILD_SQL = f"""
WITH amounts AS (
    SELECT 'six_digit_trade' AS table_name, {AMOUNT_SQL} AS amount FROM ({SIX_DIGIT_TRADE_SQL})
    UNION ALL SELECT 'staged_' || source, trade_value_usd FROM ({ROLLUP_CODES_SQL})
    UNION ALL SELECT 'consolidated_trade', trade_value_usd FROM ({CONSOLIDATED_TRADE_SQL})
    UNION ALL SELECT table_name, trade_value_usd_exp + trade_value_usd_imp
              FROM ({SUMMARY_TABLES_SQL})
)
SELECT table_name, count(amount) AS row_count, coalesce(sum(amount), 0) AS total_usd
FROM (SELECT unnest([
    'six_digit_trade', 'staged_hs92', 'staged_sitc1', 'staged_sitc2', 'consolidated_trade',
    'yrpc', 'yrp', 'yrc', 'yr', 'yc', 'yr_groups', 'yr_communities'
]) AS table_name) LEFT JOIN amounts USING (table_name) GROUP BY ALL
UNION ALL SELECT 'commodities', count(*), NULL FROM ({COMMODITIES_SQL})
UNION ALL SELECT 'communities', count(*), NULL FROM ({COMMUNITIES_SQL})
UNION ALL SELECT 'commodities_shortnames', count(*), NULL FROM ({COMMODITIES_SHORTNAMES_SQL})
UNION ALL SELECT 'countries', count(*), NULL FROM countries
"""


def release_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full release and publish row counts, USD totals and file stats per partition."""
    outputs = create_scratch_outputs(spark)
    rebuild(Inputs(spark, folder), outputs)
    return publish_manifest(outputs)


# The manifest, excluding its two file statistics columns.
FOLDER_TOTALS_SQL = f"""
WITH amounts AS (
    SELECT 'six_digit_trade' AS table_name, *, {AMOUNT_SQL} AS amount FROM ({SIX_DIGIT_TRADE_SQL})
    UNION ALL BY NAME
    SELECT 'staged_' || source AS table_name, * EXCLUDE (source), trade_value_usd AS amount
    FROM ({ROLLUP_CODES_SQL})
    UNION ALL BY NAME
    SELECT 'consolidated_trade' AS table_name, *, trade_value_usd AS amount
    FROM ({CONSOLIDATED_TRADE_SQL})
    UNION ALL BY NAME
    SELECT table_name, year, trade_value_usd_exp + trade_value_usd_imp AS amount,
           if(table_name IN ('yrpc', 'yrp', 'yrc'), reporter_iso, NULL) AS reporter_iso
    FROM ({SUMMARY_TABLES_SQL})
    UNION ALL BY NAME SELECT 'commodities' AS table_name FROM ({COMMODITIES_SQL})
    UNION ALL BY NAME SELECT 'communities' AS table_name FROM ({COMMUNITIES_SQL})
    UNION ALL BY NAME
    SELECT 'commodities_shortnames' AS table_name FROM ({COMMODITIES_SHORTNAMES_SQL})
    UNION ALL BY NAME SELECT 'countries' AS table_name FROM countries
)
SELECT table_name, source, aggregate_level, trade_flow, year, reporter_iso,
       count(*) AS row_count, sum(amount) AS total_usd
FROM amounts GROUP BY ALL
"""
