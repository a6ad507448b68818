"""Streaming tables derived directly from the revision feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.operators import revisions
from tradeloom.operators.frames import union_all
from tradeloom.schemas import FILING_KEYS
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import Outputs
from tradeloom.streaming.live_table import StreamingTable

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)

_COUNT_COLUMNS = ("revision_count", "withdrawal_count")


def latest_revisions(
    inputs: Inputs, outputs: Outputs, files_per_batch: int | None = None
) -> StreamingTable:
    """Maintain the latest revision of each corrected record, including withdrawals."""
    table = outputs.snapshots(
        "live/latest_revisions", schemas.LATEST_REVISIONS, *FILING_KEYS
    )
    feed_df = inputs.revision_stream(files_per_batch)
    return StreamingTable(table, feed_df, revisions.latest_revisions, keep_latest)


def keep_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert revisions, ignoring duplicates and any that are older than the stored revision."""
    return revisions.latest_revisions(stored.unionByName(batch))


def revision_activity(
    inputs: Inputs,
    outputs: Outputs,
    files_per_batch: int | None = None,
    late_after: timedelta = LATE_ARRIVAL_THRESHOLD,
) -> StreamingTable:
    """Count revisions, withdrawals and late arrivals by UTC revision day, source and trade year."""

    def sum_daily_counts(*count_dfs: DataFrame) -> DataFrame:
        by_day = union_all(count_dfs).groupBy("revised_on", "source", "year")
        return by_day.agg(*_sum_columns(*_COUNT_COLUMNS, "late_count"))

    epoch_day = _time_bucket("revised_at", timedelta(days=1)).cast("int")
    is_late = _gap_exceeds(F.col("revised_at"), F.col("received_at"), late_after)
    counts_df = _deduplicate_and_count(
        inputs.revision_stream(files_per_batch),
        F.date_from_unix_date(epoch_day).alias("revised_on"),
        "source",
        "year",
        is_late.cast("int").alias("late_count"),
    )
    table = outputs.snapshots(
        "live/revision_activity", schemas.REVISION_ACTIVITY, "year"
    )
    return StreamingTable(
        table, counts_df, condense=sum_daily_counts, combine=sum_daily_counts
    )


def filing_sessions(
    inputs: Inputs,
    outputs: Outputs,
    files_per_batch: int | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingTable:
    """Sessionise revisions by reporter and trade year, splitting on inactivity longer than `gap`.

    New revisions and stored sessions are merged as time intervals, so a late revision can merge
    two sessions into one.
    """
    session_start = F.col("first_revised_at")
    session_end = F.col("last_revised_at")

    def build_session_aggs(start: Column | str, end: Column | str) -> list[Column]:
        bounds = F.min(start).alias("first_revised_at"), F.max(end).alias(
            "last_revised_at"
        )
        return [*bounds, *_sum_columns(*_COUNT_COLUMNS)]

    def aggregate_time_buckets(batch: DataFrame) -> DataFrame:
        # Revisions in a time bucket of length `gap` always share a session. Pre-aggregating leaves
        # the window below one row per bucket, however many revisions a filing has.
        by_bucket = batch.groupBy(
            *FILING_KEYS, _time_bucket("revised_at", gap).alias("slot")
        )
        return by_bucket.agg(*build_session_aggs("revised_at", "revised_at")).drop(
            "slot"
        )

    def merge_sessions(sessions_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
        filing_window = Window.partitionBy(*FILING_KEYS).orderBy(
            session_start, session_end
        )
        max_previous_end = F.max(session_end).over(
            filing_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.unionByName(buckets_df)
            .withColumn(
                "after_pause", _gap_exceeds(max_previous_end, session_start, gap)
            )
            .withColumn("session", F.count_if("after_pause").over(filing_window))
            .groupBy(*FILING_KEYS, "session")
            .agg(*build_session_aggs(session_start, session_end))
        )

    feed_df = _deduplicate_and_count(
        inputs.revision_stream(files_per_batch), *FILING_KEYS, "revised_at"
    )
    table = outputs.snapshots("live/filing_sessions", schemas.FILING_SESSIONS, "year")
    return StreamingTable(table, feed_df, aggregate_time_buckets, merge_sessions)


def _deduplicate_and_count(feed_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by `revision_id`, with no time limit, and add per-row count columns."""
    count_columns = {
        "revision_count": F.lit(1),
        "withdrawal_count": F.col("withdrawn").cast("int"),
    }
    counts_df = feed_df.withColumns(count_columns).select(
        "revision_id", *columns, *count_columns
    )
    return counts_df.dropDuplicates(["revision_id"])


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals since the Unix epoch, in any session time zone."""
    interval_micros = interval // timedelta.resolution
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, interval_micros),
        F.lit(interval_micros),
    )


def _gap_exceeds(start: Column, end: Column, threshold: timedelta) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > threshold // timedelta.resolution
