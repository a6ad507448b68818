"""Batch job that harmonises three classifications into a single four-digit HS92 series."""

from collections.abc import Collection
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import (
    CONVERTED_SOURCES,
    SERIES_YEARS,
    DEFAULT_RULES,
    SourceRules,
)
from tradeloom.functions.values import total
from tradeloom.operators.consolidation import consolidate
from tradeloom.operators.conversion import recode_all, roll_up, sum_cells
from tradeloom.operators.extraction import Records, extract
from tradeloom.operators.frames import union_all
from tradeloom.schemas import FILING_KEYS, VALUE
from tradeloom.session import run_concurrently
from tradeloom.sources.dealing import PartitionedRows, build_partitioner, undealt
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import PartitionLayout, Outputs

YEARS_PER_STEP = 10


def harmonise(
    inputs: Inputs,
    outputs: Outputs,
    years: Collection[int] | None = None,
    rules: SourceRules = DEFAULT_RULES,
) -> None:
    """Overwrite the six-digit, staged and consolidated tables.

    `years` defaults to all years covered by the rules. The rules are saved in the output root.
    """
    records = inputs.records()
    correlation = inputs.correlation()
    years = rules.series_years() if years is None else years
    checkpoint = outputs.finished_years()
    checkpoint.clear()
    outputs.source_rules().write(rules)
    write_series(records, correlation, outputs, years, rules=rules)
    checkpoint.add(years)


def resume(
    inputs: Inputs,
    outputs: Outputs,
    years: Collection[int] | None = None,
    years_per_step: int = YEARS_PER_STEP,
    rules: SourceRules | None = None,
) -> list[int]:
    """Harmonise the years that no previous run has completed, and return them.

    Years are checkpointed only after all their tables are written, so an interruption loses at most
    one batch, and the next run overwrites that batch's partial output. `rules` defaults to the
    saved rules and cannot be changed once a year is complete.
    """
    if years_per_step < 1:
        raise ValueError("years_per_step must be at least 1")
    records = inputs.records()
    correlation = inputs.correlation()
    checkpoint = outputs.finished_years()
    rules_store = outputs.source_rules()
    rules = rules or rules_store.read()
    if checkpoint.runs() and rules != rules_store.read():
        raise FileExistsError(
            f"{outputs.root.path} holds years harmonised by other rules"
        )
    rules_store.write(rules)

    years = rules.series_years() if years is None else years
    pending_years = sorted(set(years).difference(checkpoint.runs()))
    for start in range(0, len(pending_years), years_per_step):
        batch_years = pending_years[start : start + years_per_step]
        write_series(
            records,
            correlation,
            outputs,
            batch_years,
            keep_other_years=True,
            rules=rules,
        )
        checkpoint.add(batch_years)
    return pending_years


def progress(outputs: Outputs) -> DataFrame:
    """Return stored row counts and USD totals per year and flow, with the completing run if any."""
    runs = outputs.finished_years().runs()
    run_by_year = F.map_from_arrays(F.lit([*runs]), F.lit([*runs.values()])).cast(
        "map<int,int>"
    )
    return (
        outputs.consolidated_trade()
        .scan()
        .groupBy("year", "trade_flow")
        .agg(F.count("*").alias("row_count"), total(VALUE).alias(VALUE))
        .withColumn("finished_by_run", run_by_year[F.col("year")])
    )


def write_series(
    records: Records,
    correlation: DataFrame,
    outputs: Outputs,
    years: Collection[int] = SERIES_YEARS,
    keep_other_years: bool = False,
    rules: SourceRules = DEFAULT_RULES,
) -> None:
    """Stage every source, then consolidate the staged data and write the result."""
    overwrite_years = years if keep_other_years else None
    with ExitStack() as held:
        first, *others = stage_sources(
            records, correlation, outputs, years, keep_other_years, rules, held
        )
        series = first.transform(consolidate, *others)
        # Overwriting years takes several filtered writes. Without persisting the rows, each would
        # recompute the consolidation with a shuffle, as a filtered union loses its partitioning.
        outputs.consolidated_trade().store(
            series, overwrite_years, held if keep_other_years else None
        )


def stage_sources(
    records: Records,
    correlation: DataFrame | None,
    outputs: Outputs,
    years: Collection[int] = SERIES_YEARS,
    keep_other_years: bool = False,
    rules: SourceRules = DEFAULT_RULES,
    held: ExitStack | None = None,
) -> list[PartitionedRows]:
    """Write the six-digit HS92 rows and four-digit totals for the given sources only.

    Each raw table is converted and repartitioned once, using a shared partitioner. The returned
    totals stay persisted until `held` is closed. The native source needs no `correlation`.
    """
    overwrite_years, partitioner = years if keep_other_years else None, undealt
    if outputs.layout is PartitionLayout.BY_REPORTER and records:
        detail_dfs = [
            extract(df, source, years, rules=rules) for source, df in records.items()
        ]
        partitioner = build_partitioner(
            union_all(detail_dfs), ("trade_flow", *FILING_KEYS)
        )

    def stage_source(source: str, detail: DataFrame) -> PartitionedRows:
        with ExitStack() as stack:
            stored = _store_detail(
                source, partitioner(detail), outputs, overwrite_years, stack
            )
            return outputs.staged(source).store(
                stored.transform(roll_up), overwrite_years, held
            )

    recoded = recode_all(records, correlation, years, rules)
    return run_concurrently(
        outputs.spark, [partial(stage_source, *item) for item in recoded.items()]
    )


def write_six_digit(recoded: Records, outputs: Outputs) -> None:
    """Write only the six-digit rows for the given sources."""
    write_tasks = [
        partial(_store_detail, source, undealt(df), outputs)
        for source, df in recoded.items()
    ]
    run_concurrently(outputs.spark, write_tasks)


def _store_detail(
    source: str,
    detail: PartitionedRows,
    outputs: Outputs,
    years: Collection[int] | None = None,
    held: ExitStack | None = None,
) -> PartitionedRows:
    """Write detail rows: as reported for the native source, summed by code for converted ones."""
    rows = detail.transform(sum_cells) if source in CONVERTED_SOURCES else detail
    return outputs.six_digit_trade().part(source).store(rows, years, held)
