"""Queries that ingest deliveries and read partitioned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from tradeloom.classifications import HS92
from tradeloom.functions.codes import strip_key_prefix
from tradeloom.functions.values import map_columns, missing_to_zero
from tradeloom.operators.extraction import has_partner
from tradeloom.operators.landing import parse_delivery
from tradeloom.plans.updates import ingest_delivery
from tradeloom.queries.harmonisation import AMOUNT_SQL
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import create_scratch_outputs
from tradeloom.sources.tables import Table


def ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Load the HS92 delivery; return parsed accepted and quarantined rows with reject reasons."""
    inputs = Inputs(spark, folder)
    delivery_name = "hs92_landing"
    outputs = create_scratch_outputs(spark)
    ingest_delivery(inputs.landing(), outputs, delivery_name)
    rejected_df = parse_delivery(outputs.quarantine(delivery_name).read())
    return rejected_df.unionByName(
        outputs.accepted(delivery_name).read(), allowMissingColumns=True
    )


INGEST_LANDING_SQL = """
WITH stripped AS (
    SELECT string_split(COLUMNS('aggregate_level|trade_flow|year|reporter_iso'), '=')[-1],
           partner_iso, commodity_code, trade_value_usd
    FROM hs92_landing
),
typed AS (
    SELECT * REPLACE (
        if(regexp_full_match(aggregate_level, '[0-6]'), aggregate_level, NULL)::INT
            AS aggregate_level,
        if(regexp_full_match(trade_flow, '(re-)?(ex|im)port'), trade_flow, NULL) AS trade_flow,
        if(regexp_full_match(year, '[0-9]{4}'), year, NULL)::INT AS year,
        if(regexp_full_match(reporter_iso, '[a-z]{3}'), reporter_iso, NULL) AS reporter_iso
    ) FROM stripped
)
SELECT *, CASE WHEN aggregate_level IS NULL THEN 'aggregate_level'
               WHEN trade_flow IS NULL THEN 'trade_flow'
               WHEN year IS NULL THEN 'year'
               WHEN reporter_iso IS NULL THEN 'reporter_iso' END AS reject_reason
FROM typed
"""


def clean_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the HS92 delivery for exploration: strip partition prefixes and zero-fill amounts."""
    stripped_df = map_columns(
        Inputs(spark, folder).landing(), StringType, strip_key_prefix
    )
    return map_columns(stripped_df, NumericType, missing_to_zero)


CLEAN_LANDING_SQL = f"""
SELECT regexp_replace(COLUMNS(* EXCLUDE (trade_value_usd)), '(?s).*=', ''),
       {AMOUNT_SQL} AS trade_value_usd
FROM hs92_landing
"""


def scan_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw HS92 records with Hive-style partitioning and read all partitions back."""
    return _write_partitioned_raw(spark, folder).read()


SCAN_PARTITIONED_SQL = "SELECT * FROM trade_hs92"


def scan_slice(
    spark: SparkSession,
    folder: str,
    level: int = 6,
    flow: str = "export",
    year: int = 2015,
) -> DataFrame:
    """Write the raw HS92 records and read only the partitions for one level, flow and year."""
    partition_filters = {
        "aggregate_level": [level],
        "trade_flow": [flow],
        "year": [year],
    }
    return (
        _write_partitioned_raw(spark, folder)
        .read_where(partition_filters)
        .where(has_partner())
    )


SCAN_SLICE_SQL = """
SELECT * FROM trade_hs92
WHERE aggregate_level = 6 AND trade_flow = 'export' AND year = 2015 AND partner_iso <> 'wld'
"""


def _write_partitioned_raw(spark: SparkSession, folder: str) -> Table:
    return (
        create_scratch_outputs(spark)
        .raw(HS92.name)
        .write(Inputs(spark, folder).raw(HS92.name))
    )
