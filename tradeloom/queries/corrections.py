"""Queries on corrected records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import revisions
from tradeloom.operators.consolidation import consolidate_records
from tradeloom.plans import updates
from tradeloom.plans.summary import publish_dimensions, publish_facts
from tradeloom.queries import derived
from tradeloom.queries.facts import NETTING_STEPS_SQL, TOTALS_STEPS_SQL
from tradeloom.queries.harmonisation import (
    CONSOLIDATED_TRADE_SQL,
    HARMONISATION_STEPS_SQL,
    RAW_RECORDS_SQL,
)
from tradeloom.queries.indicators import PROFILES_FROM_TOTALS_SQL, country_profiles
from tradeloom.session import bounded_task_size
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import create_scratch_outputs
from tradeloom.sources.scratch import materialize

RECORD_SQL = "source, aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code"


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every version of each corrected record with its validity interval."""
    inputs = Inputs(spark, folder)
    history = revisions.revision_history(inputs.revisions())
    return create_scratch_outputs(spark).revision_history().write(history).read()


REVISION_HISTORY_SQL = f"""
SELECT revision_id, {RECORD_SQL}, trade_value_usd, withdrawn,
       (row_number() OVER vintages)::INT AS version,
       revised_at AS valid_from, lead(revised_at) OVER vintages AS valid_to
FROM (SELECT DISTINCT ON (revision_id) * FROM trade_revisions)
WINDOW vintages AS (PARTITION BY {RECORD_SQL} ORDER BY revised_at, revision_id)
"""


def merge_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest revision per key into the raw records, then store and return the result."""
    inputs = Inputs(spark, folder)
    outputs = create_scratch_outputs(spark)
    updates.merge_revisions(inputs, outputs)
    return outputs.corrected_records().read()


# CTE that defines the corrected `records`. Must follow a CTE named `winners`.
CORRECTION_STEP_SQL = f"""
records AS (
    SELECT {RECORD_SQL}, trade_value_usd
    FROM (SELECT *, struct_pack({RECORD_SQL}) AS record FROM ({RAW_RECORDS_SQL}))
    ANTI JOIN (SELECT struct_pack({RECORD_SQL}) AS record FROM winners) USING (record)
    UNION ALL
    SELECT {RECORD_SQL}, trade_value_usd
    FROM winners WHERE NOT withdrawn AND source IN ('hs92', 'sitc1', 'sitc2')
)
"""
WITH_CORRECTIONS_SQL = f"""
WITH winners AS (SELECT * FROM ({REVISION_HISTORY_SQL}) WHERE valid_to IS NULL),
{CORRECTION_STEP_SQL}
"""
MERGE_REVISIONS_SQL = f"{WITH_CORRECTIONS_SQL} SELECT * FROM records"


def refresh_revised_years(spark: SparkSession, folder: str) -> DataFrame:
    """Write the consolidated table, rebuild only its revised years, and return the full table."""
    inputs = Inputs(spark, folder)
    outputs = create_scratch_outputs(spark)
    outputs.consolidated_trade().write(derived.consolidated(inputs))
    updates.refresh_revised_years(inputs, outputs)
    return outputs.consolidated_trade().scan()


REFRESH_REVISED_YEARS_SQL = f"""
{WITH_CORRECTIONS_SQL}, {HARMONISATION_STEPS_SQL} SELECT * FROM consolidated
"""


def stored_release_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the summary tables, refresh revised years, and build country profiles from them."""
    inputs = Inputs(spark, folder)
    outputs = create_scratch_outputs(spark)
    publish_dimensions(inputs, outputs)
    publish_facts(derived.consolidated(inputs), outputs)
    updates.refresh_revised_years(inputs, outputs)
    return country_profiles(spark, outputs.root.path)


STORED_RELEASE_PROFILES_SQL = f"""
{WITH_CORRECTIONS_SQL}, {HARMONISATION_STEPS_SQL}, {NETTING_STEPS_SQL}, {TOTALS_STEPS_SQL}
{PROFILES_FROM_TOTALS_SQL}
"""


def revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published cells that pending revisions would add, remove or change."""
    inputs = Inputs(spark, folder)
    latest_revisions = materialize(revisions.latest_revisions(inputs.revisions()))
    return revisions.revision_impact(
        inputs.records(), latest_revisions, inputs.correlation()
    )


REVISION_IMPACT_SQL = f"""
WITH compared AS (
    SELECT trade_flow, year, reporter_iso, partner_iso, commodity_code,
           max(trade_value_usd) FILTER (NOT revised) AS old_usd,
           max(trade_value_usd) FILTER (revised) AS new_usd
    FROM (SELECT false AS revised, * FROM ({CONSOLIDATED_TRADE_SQL})
          UNION ALL SELECT true, * FROM ({REFRESH_REVISED_YEARS_SQL}))
    GROUP BY ALL
)
SELECT * EXCLUDE (old_usd, new_usd),
       CASE WHEN old_usd IS NULL THEN 'added' WHEN new_usd IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_usd, new_usd
FROM compared WHERE coalesce(abs(new_usd - old_usd) >= 0.5, true)
"""


def earlier_release(
    spark: SparkSession, folder: str, age: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return the consolidated table as of the latest revision timestamp minus `age`."""
    inputs = Inputs(spark, folder)
    (latest_micros,) = (
        inputs.revisions().agg(F.max(F.unix_micros("revised_at"))).first()
    )
    cutoff = F.timestamp_micros(
        F.lit(latest_micros).cast("long") - age // timedelta.resolution
    )
    revisions_as_of = inputs.revisions().where(F.col("revised_at") <= cutoff)
    with bounded_task_size(spark, inputs.correction_bytes()):
        latest_revisions = materialize(revisions.latest_revisions(revisions_as_of))
        corrected = revisions.correct_records(inputs.records(), latest_revisions)
        return materialize(consolidate_records(corrected, inputs.correlation()))


EARLIER_RELEASE_SQL = f"""
WITH winners AS (
    SELECT *, max(valid_from) OVER () - INTERVAL 720 HOURS AS moment FROM ({REVISION_HISTORY_SQL})
    QUALIFY valid_from <= moment AND coalesce(moment < valid_to, true)
),
{CORRECTION_STEP_SQL}, {HARMONISATION_STEPS_SQL}
SELECT * FROM consolidated
"""
