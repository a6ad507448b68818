"""Graph queries on trade networks and the code conversion table."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.indicators.specialisation import filter_specialisations
from tradeloom.networks import blocs, families
from tradeloom.networks.backbone import spanning_backbone
from tradeloom.networks.centrality import supplier_rank
from tradeloom.networks.complexity import fitness_and_complexity
from tradeloom.operators.extraction import extract_all
from tradeloom.queries import derived
from tradeloom.queries.harmonisation import AMOUNT_SQL, WITH_HARMONISATION_SQL
from tradeloom.queries.indicators import product_proximity, revealed_advantage
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.scratch import materialize


def code_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group SITC1, SITC2 and HS92 codes into connected components of the conversion graph."""
    return families.code_families(Inputs(spark, folder).correlation())


CODE_FAMILIES_SQL = """
WITH RECURSIVE listed AS (
    SELECT ['sitc1:' || sitc1, 'sitc2:' || sitc2, 'hs92:' || hs92] AS labels
    FROM product_correlation
),
links AS (
    SELECT DISTINCT a, b FROM listed, unnest(labels) one(a), unnest(labels) other(b)
    WHERE a IS NOT NULL AND b IS NOT NULL
),
reached(label, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT b, origin FROM reached JOIN links ON a = label AND origin < b
),
named AS (SELECT label, min(origin) AS family FROM reached GROUP BY label)
SELECT split_part(label, ':', 1) AS classification, label[strpos(label, ':') + 1:] AS code, family,
       count(*) OVER (PARTITION BY family) AS family_size
FROM named
"""


def code_family_series(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate trade by code family so values are comparable across classifications."""
    inputs = Inputs(spark, folder)
    families_df = materialize(families.code_families(inputs.correlation()))
    return families.family_series(extract_all(inputs.records()), families_df)


CODE_FAMILY_SERIES_SQL = f"""
{WITH_HARMONISATION_SQL},
sums AS (
    SELECT source, trade_flow, year, reporter_iso, partner_iso,
           coalesce(family, 'none') AS family, sum({AMOUNT_SQL}) AS amount
    FROM detail LEFT JOIN ({CODE_FAMILIES_SQL}) ON classification = source AND code = commodity_code
    GROUP BY ALL
)
SELECT * EXCLUDE (source, amount), max(amount) AS trade_value_usd, count(*)::INT AS source_count
FROM sums GROUP BY ALL
"""


def trade_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's supplier centrality in the trade network per year and heading."""
    return supplier_rank(derived.fact(Inputs(spark, folder), "yrpc"))


def economic_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute country fitness and product complexity per year."""
    return fitness_and_complexity(
        filter_specialisations(revealed_advantage(spark, folder))
    )


def product_space_backbone(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each year's product space to a spanning backbone of its highest-proximity edges."""
    return spanning_backbone(product_proximity(spark, folder))


def trade_blocs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of countries that trade mostly with each other, per year."""
    return blocs.trade_blocs(derived.fact(Inputs(spark, folder), "yrp"))
