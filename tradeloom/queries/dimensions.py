"""Queries that publish the dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.dimensions import PALETTE
from tradeloom.plans.summary import publish_dimensions
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import create_scratch_outputs


def _publish(inputs: Inputs, name: str) -> DataFrame:
    outputs = create_scratch_outputs(inputs.spark)
    publish_dimensions(inputs, outputs, [name])
    return outputs.dimension(name).read_as_stored()


def commodities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each HS92 heading with its full name, chapter and chapter name."""
    return _publish(Inputs(spark, folder), "commodities")


COMMODITIES_SQL = """
WITH described AS (
    SELECT code, min(description) AS description
    FROM product_codes WHERE classification = 'H0' GROUP BY code
)
SELECT heading.code AS commodity_code, heading.description AS commodity_fullname_english,
       left(heading.code, 2) AS group_code, chapter.description AS group_fullname_english
FROM described heading LEFT JOIN described chapter ON chapter.code = left(heading.code, 2)
WHERE length(heading.code) = 4
"""


def communities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each heading's product community, with one display colour per community."""
    return _publish(Inputs(spark, folder), "communities")


COMMUNITIES_SQL = f"""
WITH members AS (
    SELECT DISTINCT ON (commodity_code)
           commodity_code, group_id AS community_code, group_name AS community_name
    FROM ({COMMODITIES_SQL}) LEFT JOIN hs_product_names ON hs = commodity_code
    ORDER BY group_id NULLS LAST, group_name NULLS LAST
),
placed AS (
    SELECT *, min(commodity_code) OVER (PARTITION BY community_code) AS first_code FROM members
)
SELECT * EXCLUDE (first_code),
       list_extract({list(PALETTE)}, dense_rank() OVER (ORDER BY first_code)) AS community_color
FROM placed
"""


def commodities_shortnames(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each heading's full name and short display name."""
    return _publish(Inputs(spark, folder), "commodities_shortnames")


COMMODITIES_SHORTNAMES_SQL = f"""
SELECT commodity_code, commodity_fullname_english, min(product_name) AS commodity_shortname_english
FROM ({COMMODITIES_SQL}) LEFT JOIN hs_product_names ON hs = commodity_code GROUP BY ALL
"""


def publish_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the supplied country list unchanged."""
    return _publish(Inputs(spark, folder), "countries")


PUBLISH_COUNTRIES_SQL = "SELECT country_iso, country_name, continent FROM countries"
