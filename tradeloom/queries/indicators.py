"""Queries for trade indicators."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.indicators import bilateral, dynamics, rankings, repairs, specialisation
from tradeloom.indicators.reconciliation import reconcile_mirrors
from tradeloom.indicators.splicing import splice_series
from tradeloom.operators.consolidation import source_sums
from tradeloom.queries import derived
from tradeloom.queries.dimensions import COMMODITIES_SHORTNAMES_SQL, COMMUNITIES_SQL
from tradeloom.queries.facts import MEASURE_SUMS_SQL, WITH_FACTS_SQL
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.scratch import materialize


def top_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's top five export destinations and import origins per year."""
    inputs = Inputs(spark, folder)
    return rankings.top_partners(derived.fact(inputs, "yrp"), inputs.countries())


TOP_PARTNERS_SQL = f"""
{WITH_FACTS_SQL},
directed AS (
    SELECT *, 'export' AS direction, trade_value_usd_exp AS trade_value_usd FROM yrp
    UNION ALL SELECT *, 'import', trade_value_usd_imp FROM yrp
)
SELECT year, reporter_iso, direction,
       (row_number() OVER (side ORDER BY trade_value_usd DESC, partner_iso))::INT AS rank,
       partner_iso, country_name AS partner_name, trade_value_usd,
       trade_value_usd / sum(trade_value_usd) OVER side AS share
FROM directed LEFT JOIN countries ON country_iso = partner_iso WHERE trade_value_usd > 0
WINDOW side AS (PARTITION BY year, reporter_iso, direction) QUALIFY rank <= 5
"""


def top_export_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's top ten export headings per year, with labels and community colours."""
    inputs = Inputs(spark, folder)
    labels = [
        derived.dimension(inputs, name)
        for name in ("commodities_shortnames", "communities")
    ]
    return rankings.top_export_products(derived.fact(inputs, "yrc"), *labels)


TOP_EXPORT_PRODUCTS_SQL = f"""
{WITH_FACTS_SQL}
SELECT year, reporter_iso,
       (row_number() OVER (basket ORDER BY trade_value_usd_exp DESC,
                                           commodity_code NULLS LAST))::INT AS rank,
       commodity_code, commodity_shortname_english, community_name, community_color,
       trade_value_usd_exp, trade_value_usd_exp / sum(trade_value_usd_exp) OVER basket AS share
FROM yrc
LEFT JOIN ({COMMODITIES_SHORTNAMES_SQL}) USING (commodity_code)
LEFT JOIN ({COMMUNITIES_SQL}) USING (commodity_code)
WHERE trade_value_usd_exp > 0
WINDOW basket AS (PARTITION BY year, reporter_iso) QUALIFY rank <= 10
"""


def country_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's annual totals, export rank, and top partners and headings."""
    inputs = Inputs(spark, folder)
    return rankings.country_profiles(
        *derived.facts(inputs, "yr", "yrp", "yrc"), inputs.countries()
    )


def _top_item_sql(table: str, item: str, measure: str) -> str:
    return f"""(
    SELECT {item} FROM {table} AS own
    WHERE own.year = yr.year AND own.reporter_iso = yr.reporter_iso
      AND own.{measure} > 0 AND {item} IS NOT NULL
    ORDER BY own.{measure} DESC, {item} LIMIT 1
    )"""


PROFILES_FROM_TOTALS_SQL = f"""
SELECT year, reporter_iso, country_name, trade_value_usd_exp, trade_value_usd_imp,
       (rank() OVER (PARTITION BY year ORDER BY trade_value_usd_exp DESC))::INT AS export_rank,
       {_top_item_sql("yrp", "partner_iso", "trade_value_usd_exp")} AS top_destination_iso,
       {_top_item_sql("yrp", "partner_iso", "trade_value_usd_imp")} AS top_origin_iso,
       {_top_item_sql("yrc", "commodity_code", "trade_value_usd_exp")} AS top_export_code,
       {_top_item_sql("yrc", "commodity_code", "trade_value_usd_imp")} AS top_import_code
FROM yr LEFT JOIN countries ON country_iso = reporter_iso
"""
COUNTRY_PROFILES_SQL = f"{WITH_FACTS_SQL} {PROFILES_FROM_TOTALS_SQL}"


def import_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute supplier concentration (Herfindahl-Hirschman index) per year, country and heading."""
    return rankings.import_concentration(derived.fact(Inputs(spark, folder), "yrpc"))


IMPORT_CONCENTRATION_SQL = f"""
{WITH_FACTS_SQL},
suppliers AS (
    SELECT *, trade_value_usd_imp AS amount,
           amount / sum(amount) OVER (PARTITION BY year, reporter_iso, commodity_code) AS share
    FROM yrpc WHERE trade_value_usd_imp > 0
)
SELECT year, reporter_iso, commodity_code, sum(amount) AS trade_value_usd_imp,
       count(*) AS supplier_count, sum(share * share) AS concentration,
       first(partner_iso ORDER BY amount DESC, partner_iso) AS top_partner_iso,
       max(share) AS top_share
FROM suppliers GROUP BY ALL
"""


def continent_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Sum annual trade by continent pair, with reporter and partner subtotals and a world total."""
    inputs = Inputs(spark, folder)
    return bilateral.continent_flows(derived.fact(inputs, "yrpc"), inputs.countries())


CONTINENT_FLOWS_SQL = f"""
{WITH_FACTS_SQL}
SELECT year, coalesce(reporter.continent, 'unknown') AS reporter_continent,
       coalesce(partner.continent, 'unknown') AS partner_continent, {MEASURE_SUMS_SQL}
FROM yrp
LEFT JOIN countries reporter ON reporter.country_iso = reporter_iso
LEFT JOIN countries partner ON partner.country_iso = partner_iso
GROUP BY year, CUBE (reporter_continent, partner_continent)
"""


def intra_industry_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country pair's share of two-way trade within headings (Grubel-Lloyd index)."""
    return bilateral.intra_industry_trade(derived.fact(Inputs(spark, folder), "yrpc"))


INTRA_INDUSTRY_TRADE_SQL = f"""
{WITH_FACTS_SQL}
SELECT year, reporter_iso, partner_iso, sum(trade_value_usd_exp + trade_value_usd_imp) AS total_usd,
       2 * sum(least(trade_value_usd_exp, trade_value_usd_imp)) AS two_way_usd,
       count(*) FILTER (trade_value_usd_exp > 0 AND trade_value_usd_imp > 0) AS two_way_headings,
       two_way_usd / total_usd AS two_way_share
FROM yrpc WHERE commodity_code <> '9999' GROUP BY year, reporter_iso, partner_iso
"""


def mirror_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the exporter-reported and importer-reported values of each trade flow."""
    return bilateral.mirror_discrepancies(
        derived.stored_fact(Inputs(spark, folder), "yrpc")
    )


MIRROR_DISCREPANCIES_SQL = f"""
{WITH_FACTS_SQL},
comparable AS (
    SELECT yrpc.* FROM yrpc
    SEMI JOIN yr ON yr.year = yrpc.year AND yr.reporter_iso = yrpc.partner_iso
    WHERE reporter_iso <> partner_iso
),
sold AS (
    SELECT struct_pack(year, exporter_iso := reporter_iso, importer_iso := partner_iso,
                       commodity_code) AS cell, trade_value_usd_exp
    FROM comparable WHERE trade_value_usd_exp > 0
),
bought AS (
    SELECT struct_pack(year, exporter_iso := partner_iso, importer_iso := reporter_iso,
                       commodity_code) AS cell, trade_value_usd_imp
    FROM comparable WHERE trade_value_usd_imp > 0
)
SELECT unnest(cell), coalesce(trade_value_usd_exp, 0) AS exported_usd,
       coalesce(trade_value_usd_imp, 0) AS imported_usd,
       (imported_usd - exported_usd) / (imported_usd + exported_usd) AS relative_gap
FROM sold FULL JOIN bought USING (cell)
"""


def reconciled_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile mirror reports into one value per flow, weighted by each reporter's consistency."""
    return reconcile_mirrors(derived.fact(Inputs(spark, folder), "yrpc"))


RECONCILED_TRADE_SQL = f"""
{WITH_FACTS_SQL},
sold AS (
    SELECT year, reporter_iso AS exporter_iso, partner_iso AS importer_iso,
           struct_pack(commodity_code) AS code, trade_value_usd_exp AS exported_usd
    FROM yrpc WHERE reporter_iso <> partner_iso AND trade_value_usd_exp > 0
),
bought AS (
    SELECT year, partner_iso AS exporter_iso, reporter_iso AS importer_iso,
           struct_pack(commodity_code) AS code, trade_value_usd_imp AS imported_usd
    FROM yrpc WHERE reporter_iso <> partner_iso AND trade_value_usd_imp > 0
),
marked_up AS (
    SELECT *, coalesce(median(imported_usd / exported_usd) OVER (PARTITION BY year), 1) AS markup
    FROM sold FULL JOIN bought USING (year, exporter_iso, importer_iso, code)
),
gaps AS (SELECT *, imported_usd / markup AS adjusted, ln(adjusted / exported_usd) ** 2 AS gap
         FROM marked_up),
judged AS (
    SELECT *, avg(gap) OVER (PARTITION BY year, exporter_iso) AS exporter_error,
           avg(gap) OVER (PARTITION BY year, importer_iso) AS importer_error
    FROM gaps
)
SELECT year, exporter_iso, importer_iso, code.commodity_code, exported_usd, imported_usd, markup,
       CASE WHEN gap IS NULL THEN coalesce(exported_usd, adjusted)
            WHEN exporter_error + importer_error = 0 THEN (exported_usd + adjusted) / 2
            ELSE (exported_usd * importer_error + adjusted * exporter_error)
                 / (exporter_error + importer_error) END AS reconciled_usd
FROM judged
"""


def mirror_nonreporters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trade for each year's non-reporting countries from their partners' reports."""
    inputs = Inputs(spark, folder)
    yrpc_df = derived.stored_fact(inputs, "yrpc")
    return bilateral.mirror_nonreporters(yrpc_df, inputs.countries())


MIRROR_NONREPORTERS_SQL = f"""
{WITH_FACTS_SQL}
SELECT year, country_iso, commodity_code, sum(yrpc.trade_value_usd_imp) AS trade_value_usd_exp,
       sum(yrpc.trade_value_usd_exp) AS trade_value_usd_imp,
       count(DISTINCT reporter_iso) AS reporter_count
FROM yrpc JOIN countries ON country_iso = partner_iso
ANTI JOIN yr ON yr.year = yrpc.year AND yr.reporter_iso = country_iso
GROUP BY ALL
"""


def balance_and_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute balance, annual growth and five-year export CAGR per bilateral product series."""
    return dynamics.balance_and_growth(derived.fact(Inputs(spark, folder), "yrpc"))


WITH_LINKS_SQL = f"""
{WITH_FACTS_SQL},
links AS (
    SELECT year, struct_pack(reporter_iso, partner_iso, commodity_code) AS link,
           trade_value_usd_exp AS exports, trade_value_usd_imp AS imports
    FROM yrpc
)
"""
BALANCE_AND_GROWTH_SQL = f"""
{WITH_LINKS_SQL}
SELECT now.year, unnest(now.link), now.exports - now.imports AS balance_usd,
       now.exports / nullif(one_back.exports, 0) - 1 AS export_growth,
       now.imports / nullif(one_back.imports, 0) - 1 AS import_growth,
       pow(now.exports / nullif(five_back.exports, 0), 0.2) - 1 AS export_growth_5y
FROM links now
LEFT JOIN links one_back ON one_back.link = now.link AND one_back.year = now.year - 1
LEFT JOIN links five_back ON five_back.link = now.link AND five_back.year = now.year - 5
"""


def export_growth_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose export growth per country into intensive and extensive (market/product) margins."""
    return dynamics.export_growth_margins(derived.fact(Inputs(spark, folder), "yrpc"))


EXPORT_GROWTH_MARGINS_SQL = f"""
{WITH_LINKS_SQL},
now AS (SELECT year, link, exports AS now_usd FROM links WHERE exports > 0),
earlier AS (SELECT year + 1 AS year, link, exports AS earlier_usd FROM links WHERE exports > 0),
changes AS (
    SELECT year, link.reporter_iso, coalesce(now_usd, 0) - coalesce(earlier_usd, 0) AS amount,
           CASE WHEN now_usd IS NOT NULL AND earlier_usd IS NOT NULL THEN 'continuing'
                WHEN count(earlier_usd) OVER product = 0 THEN 'new_product'
                WHEN count(now_usd) OVER product = 0 THEN 'lost_product'
                WHEN earlier_usd IS NULL THEN 'new_market'
                ELSE 'lost_market' END AS margin
    FROM now FULL JOIN earlier USING (year, link)
    WINDOW filing AS (PARTITION BY year, link.reporter_iso),
           product AS (PARTITION BY year, link.reporter_iso, link.commodity_code)
    QUALIFY count(now_usd) OVER filing > 0 AND count(earlier_usd) OVER filing > 0
)
SELECT year, reporter_iso, margin, count(*) AS link_count, sum(amount) AS change_usd
FROM changes GROUP BY ALL
"""


def export_spell_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of each country's export relationships."""
    return dynamics.export_spell_survival(
        derived.stored_fact(Inputs(spark, folder), "yrpc")
    )


EXPORT_SPELL_SURVIVAL_SQL = f"""
{WITH_LINKS_SQL},
spells AS (
    SELECT link.reporter_iso, max(year) + 1 AS year, count(*)::INT AS duration
    FROM (SELECT *, year - row_number() OVER (PARTITION BY link ORDER BY year) AS spell
          FROM links WHERE exports > 0)
    GROUP BY link, spell
),
counted AS (
    SELECT reporter_iso, duration,
           (sum(count(*)) OVER (PARTITION BY reporter_iso ORDER BY -duration))::BIGINT AS at_risk,
           count(trade_value_usd_exp) AS ended, count(*) - ended AS censored
    FROM spells LEFT JOIN yr USING (year, reporter_iso) GROUP BY reporter_iso, duration
)
SELECT *,
       product(1 - ended / at_risk) OVER (PARTITION BY reporter_iso ORDER BY duration) AS survival
FROM counted
"""


def fill_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Linearly interpolate each country's product series across its non-reporting years."""
    return repairs.fill_series_gaps(derived.stored_fact(Inputs(spark, folder), "yrc"))


FILL_SERIES_GAPS_SQL = f"""
{WITH_FACTS_SQL},
gap_years AS (
    SELECT reporter_iso, first_year, last_year, unnest(range(first_year + 1, last_year))::INT AS gap
    FROM (SELECT reporter_iso, year AS first_year,
                 lead(year) OVER (PARTITION BY reporter_iso ORDER BY year) AS last_year FROM yr)
),
weighted AS (
    SELECT *, 1 - abs(year - gap) / (last_year - first_year) AS weight
    FROM gap_years JOIN yrc USING (reporter_iso) WHERE year IN (first_year, last_year)
)
SELECT *, false AS interpolated FROM yrc
UNION ALL
SELECT gap, reporter_iso, commodity_code,
       sum(weight * trade_value_usd_exp), sum(weight * trade_value_usd_imp), true
FROM weighted GROUP BY ALL
"""


def series_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers within each series, such as amounts reported in the wrong unit."""
    return repairs.series_outliers(derived.consolidated(Inputs(spark, folder)))


SERIES_OUTLIERS_SQL = f"""
{WITH_FACTS_SQL},
logs AS (
    SELECT * EXCLUDE (aggregate_level), ln(trade_value_usd) AS x,
           struct_pack(trade_flow, reporter_iso, partner_iso, commodity_code) AS series
    FROM consolidated WHERE trade_value_usd > 0
),
levels AS (SELECT series, median(x) AS level FROM logs GROUP BY ALL HAVING count(*) >= 8),
spreads AS (
    SELECT series, level, median(abs(x - level)) AS spread
    FROM logs JOIN levels USING (series) GROUP BY ALL HAVING spread >= 1e-6
)
SELECT logs.* EXCLUDE (x, series), exp(level) AS typical_usd, 0.6745 * (x - level) / spread AS score
FROM logs JOIN spreads USING (series) WHERE abs(score) > 3.5
"""


def splice_classification_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consolidated series and a version adjusted for classification breaks."""
    return splice_series(
        materialize(source_sums(derived.heading_rows(Inputs(spark, folder))))
    )


def revealed_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revealed comparative advantage (RCA) per year, country and heading."""
    yrc_df = derived.stored_fact(Inputs(spark, folder), "yrc")
    return specialisation.revealed_advantage(yrc_df)


REVEALED_ADVANTAGE_SQL = f"""
{WITH_FACTS_SQL},
shares AS (
    SELECT year, reporter_iso, commodity_code,
           amount / sum(amount) OVER (PARTITION BY year, reporter_iso) AS export_share,
           sum(amount) OVER (PARTITION BY year, commodity_code)
               / sum(amount) OVER (PARTITION BY year) AS world_share
    FROM (SELECT *, trade_value_usd_exp AS amount FROM yrc)
    WHERE amount > 0 AND commodity_code <> '9999'
)
SELECT * EXCLUDE (world_share), export_share / world_share AS rca, round(rca, 9) >= 1 AS advantaged
FROM shares
"""


def product_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual product space proximity from the countries specialised in both headings."""
    specialisations_df = specialisation.filter_specialisations(
        revealed_advantage(spark, folder)
    )
    return specialisation.product_proximity(specialisations_df)


PRODUCT_PROXIMITY_SQL = f"""
WITH strong AS (
    SELECT *, count(*) OVER (PARTITION BY year, commodity_code) AS ubiquity
    FROM ({REVEALED_ADVANTAGE_SQL}) WHERE advantaged
)
SELECT year, a.commodity_code AS code_a, b.commodity_code AS code_b, count(*) AS shared_reporters,
       count(*) / max(greatest(a.ubiquity, b.ubiquity)) AS proximity
FROM strong a JOIN strong b USING (year, reporter_iso)
WHERE a.commodity_code < b.commodity_code GROUP BY ALL
"""


def export_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute export basket similarity (Finger-Kreinin index) per year and country pair."""
    return specialisation.export_similarity(derived.fact(Inputs(spark, folder), "yrc"))


EXPORT_SIMILARITY_SQL = f"""
WITH baskets AS ({REVEALED_ADVANTAGE_SQL})
SELECT year, a.reporter_iso AS reporter_a, b.reporter_iso AS reporter_b,
       count(*) AS shared_headings, sum(least(a.export_share, b.export_share)) AS similarity
FROM baskets a JOIN baskets b USING (year, commodity_code)
WHERE a.reporter_iso < b.reporter_iso GROUP BY ALL
"""
