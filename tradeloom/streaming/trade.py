"""Streaming trade tables, updated as records and corrections arrive."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tradeloom import schemas
from tradeloom.classifications import SERIES_YEARS
from tradeloom.functions.codes import in_years
from tradeloom.operators import revisions
from tradeloom.operators.consolidation import (
    merge_source_sums,
    heading_rows,
    largest_source_sum,
    source_sums,
)
from tradeloom.operators.netting import net_trade
from tradeloom.operators.totals import fact_totals, filings
from tradeloom.schemas import FILING_KEYS, FLOW_CELL_KEYS
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import Outputs
from tradeloom.streaming.feed import keep_latest
from tradeloom.streaming.live_table import StreamingTable


def consolidated_trade(
    inputs: Inputs,
    outputs: Outputs,
    files_per_batch: int | None = None,
    years: Collection[int] = SERIES_YEARS,
) -> StreamingTable:
    """Maintain the consolidated table as files arrive for the three classifications.

    Each source's running sum is stored alongside the maximum, since a later row can reduce a cell's
    value or change which source is largest. The table is therefore the stream's only state.
    """
    group_keys = ("aggregate_level", *FLOW_CELL_KEYS)

    def merge_sums(existing_df: DataFrame, batch_sums_df: DataFrame) -> DataFrame:
        return merge_source_sums(existing_df.unionByName(batch_sums_df), group_keys)

    table = outputs.snapshots(
        "live/consolidated_trade", schemas.SOURCE_SUMS, *FILING_KEYS
    )
    headings_df = heading_rows(
        inputs.record_streams(files_per_batch), inputs.correlation(), years
    )
    return StreamingTable(
        table, headings_df, partial(source_sums, keys=group_keys), merge_sums
    )


def revised_totals(
    inputs: Inputs,
    outputs: Outputs,
    files_per_batch: int | None = None,
    years: Collection[int] = SERIES_YEARS,
) -> StreamingTable:
    """Maintain each country's yearly net totals as corrections arrive.

    A new root is backfilled from the raw tables. Selecting the largest source and flooring at 0
    cannot be reversed by applying a delta, so each micro-batch recomputes the filings it affects.
    """
    records = inputs.records()
    correlation = inputs.correlation()
    table = outputs.snapshots("live/revised_totals", schemas.FACTS["yr"], "year")
    revisions_table = outputs.snapshots(
        "live/revised_totals/winners", schemas.LATEST_REVISIONS, *FILING_KEYS
    )

    def compute_totals(df: DataFrame) -> DataFrame:
        return fact_totals(net_trade(df, largest_source_sum), "yr")

    def recompute_affected_filings(
        existing_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        # This upsert is idempotent, so it is safe to replay if the job stops after this step.
        revisions_table.merge(batch_df, keep_latest)
        filings_df = filings(batch_df)
        latest_df = revisions_table.read(revisions_table.partitions_of(batch_df)).join(
            filings_df, list(FILING_KEYS), "left_semi"
        )
        revised_df = revisions.revised_heading_rows(
            records, latest_df, correlation, years
        )
        unchanged_df = existing_df.join(filings_df, list(FILING_KEYS), "left_anti")
        return unchanged_df.unionByName(compute_totals(revised_df.where("corrected")))

    if not table.exists():
        table.write(compute_totals(heading_rows(records, correlation, years)))
    feed_df = revisions.filter_known_sources(inputs.revision_stream(files_per_batch))
    return StreamingTable(
        table,
        feed_df.where(in_years(years)),
        revisions.latest_revisions,
        recompute_affected_filings,
    )
