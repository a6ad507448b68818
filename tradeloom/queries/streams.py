"""Queries that run a streaming job over all available files and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.queries.corrections import RECORD_SQL, WITH_CORRECTIONS_SQL
from tradeloom.queries.facts import MEASURE_SUMS_SQL, NETTING_STEPS_SQL
from tradeloom.queries.harmonisation import HARMONISATION_STEPS_SQL
from tradeloom.schemas import TRADE_COLUMNS
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import Outputs, create_scratch_outputs
from tradeloom.streaming import feed, trade
from tradeloom.streaming.live_table import StreamingTable


def _run_available_now(
    inputs: Inputs, job: Callable[[Inputs, Outputs], StreamingTable]
) -> DataFrame:
    return job(inputs, create_scratch_outputs(inputs.spark)).catch_up()


def stream_consolidated_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Build the consolidated table by streaming the three raw tables."""
    return _run_available_now(Inputs(spark, folder), trade.consolidated_trade).select(
        *TRADE_COLUMNS
    )


def stream_revised_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's yearly net totals after applying the revision stream."""
    return _run_available_now(Inputs(spark, folder), trade.revised_totals)


REVISED_TOTALS_SQL = f"""
{WITH_CORRECTIONS_SQL}, {HARMONISATION_STEPS_SQL}, {NETTING_STEPS_SQL}
SELECT year, reporter_iso, {MEASURE_SUMS_SQL} FROM yrpc GROUP BY ALL
"""


def stream_latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest revision of each record in the revision stream."""
    return _run_available_now(Inputs(spark, folder), feed.latest_revisions)


LATEST_REVISIONS_SQL = f"""
SELECT DISTINCT ON ({RECORD_SQL}) {RECORD_SQL}, trade_value_usd, withdrawn, revision_id, revised_at
FROM trade_revisions ORDER BY revised_at DESC, revision_id DESC
"""


def stream_revision_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count revisions, withdrawals and late arrivals per day, source and trade year."""
    return _run_available_now(Inputs(spark, folder), feed.revision_activity)


REVISION_ACTIVITY_SQL = """
SELECT make_timestamp(epoch_us(revised_at))::DATE AS revised_on, source, year,
       count(*) AS revision_count, count(*) FILTER (withdrawn) AS withdrawal_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 3600e6) AS late_count
FROM (SELECT DISTINCT ON (revision_id) * FROM trade_revisions) GROUP BY ALL
"""


def stream_filing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group revisions into filing sessions so that a year is rebuilt only once per filing."""
    return _run_available_now(Inputs(spark, folder), feed.filing_sessions)


FILING_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, epoch_us(revised_at) - lag(epoch_us(revised_at)) OVER (
               PARTITION BY reporter_iso, year ORDER BY revised_at) > 1800e6 AS after_pause
    FROM (SELECT DISTINCT ON (revision_id) * FROM trade_revisions)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
               PARTITION BY reporter_iso, year ORDER BY revised_at) AS session
    FROM paused
)
SELECT reporter_iso, year, min(revised_at) AS first_revised_at, max(revised_at) AS last_revised_at,
       count(*) AS revision_count, count(*) FILTER (withdrawn) AS withdrawal_count
FROM numbered GROUP BY reporter_iso, year, session
"""
