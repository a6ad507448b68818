"""Incremental jobs that append years, apply corrections and ingest deliveries."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tradeloom.classifications import SERIES_YEARS
from tradeloom.functions.codes import in_years
from tradeloom.operators import landing, revisions
from tradeloom.operators.consolidation import consolidate_records
from tradeloom.operators.extraction import Records
from tradeloom.operators.frames import union_with_label
from tradeloom.plans.harmonisation import write_series
from tradeloom.plans.summary import publish_facts
from tradeloom.session import bounded_task_size, run_concurrently
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import Outputs
from tradeloom.sources.scratch import materialize


def append_year(
    inputs: Inputs, outputs: Outputs, year: int, revised: bool = False
) -> None:
    """Append one year to the stored tables, overwriting it if it already exists.

    The year is built from its own raw rows, with corrections applied if `revised` is true.
    """
    records = inputs.records()
    if revised:
        feed = inputs.revisions().where(in_years([year]))
        records = revisions.correct_records(
            records, materialize(revisions.latest_revisions(feed))
        )
    update_years(records, inputs.correlation(), outputs, [year])


def refresh_revised_years(
    inputs: Inputs, outputs: Outputs, years: Collection[int] | None = None
) -> list[int]:
    """Rebuild each revised year in `years` from corrected records and return the rebuilt years.

    `years` defaults to the years marked finished in the output root, or the full series if none.
    """
    if years is None:
        years = outputs.finished_years().runs() or SERIES_YEARS
    with bounded_task_size(inputs.spark, inputs.correction_bytes()):
        latest_revisions = materialize(revisions.latest_revisions(inputs.revisions()))
        revised_years = revisions.revised_years(latest_revisions, years)
        corrected = revisions.correct_records(inputs.records(), latest_revisions)
        update_years(corrected, inputs.correlation(), outputs, revised_years)
    return revised_years


def update_years(
    records: Records, correlation: DataFrame, outputs: Outputs, years: Collection[int]
) -> None:
    """Overwrite `years` in any staged, consolidated and fact tables that exist in the output root.

    Years are independent, so the result matches a full rebuild with the root's stored source rules
    and the job is safe to retry after a failure. Files for other years are not modified.
    """
    series = outputs.consolidated_trade()
    has_facts = outputs.fact("yrpc").exists()
    if not (series.exists() or has_facts):
        raise FileNotFoundError(f"{outputs.root.path} holds no tables to update")
    if not years:
        return

    rules = outputs.source_rules().read()
    consolidated = consolidate_records(records, correlation, years, rules)
    if outputs.six_digit_trade().exists():
        write_series(
            records, correlation, outputs, years, keep_other_years=True, rules=rules
        )
        outputs.finished_years().add(years)
    elif series.exists():
        series.write(consolidated, years)
    if has_facts:
        publish_facts(
            series.read(years) if series.exists() else consolidated, outputs, years
        )


def merge_revisions(inputs: Inputs, outputs: Outputs) -> None:
    """Merge the full revision feed to date into a corrected copy of the raw tables.

    The first run copies the inputs, which are never modified. Later runs rewrite only the
    partitions that have revisions. If a run fails, the previous copy remains readable.
    """
    feed = revisions.filter_known_sources(inputs.revisions())
    latest_revisions = materialize(revisions.latest_revisions(feed))
    table = outputs.corrected_records()
    if table.exists():
        table.merge(latest_revisions, revisions.apply_revisions)
        return
    # Most years have no revisions and can skip the join.
    is_unrevised_year = in_years(
        set(SERIES_YEARS).difference(revisions.revised_years(latest_revisions))
    )
    raw = union_with_label(inputs.records())
    table.write(
        raw.where(is_unrevised_year).unionByName(
            revisions.apply_revisions(raw.where(~is_unrevised_year), latest_revisions)
        )
    )


def ingest_delivery(df: DataFrame, outputs: Outputs, delivery: str) -> None:
    """Write a delivery's valid rows as raw records and quarantine the invalid rows.

    Both tables are scoped to the delivery name, so reloading a delivery overwrites them.
    """
    if not delivery.replace("-", "").replace("_", "").isalnum():
        raise ValueError(
            f"delivery name {delivery!r} must be letters, digits, '-' and '_'"
        )
    writes = [
        lambda: outputs.accepted(delivery).write(landing.accepted_rows(df)),
        lambda: outputs.quarantine(delivery).write(landing.rejected_rows(df)),
    ]
    run_concurrently(outputs.spark, writes)
