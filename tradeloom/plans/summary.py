"""Summary job: build seven fact tables from the consolidated table, plus four dimension tables."""

import logging
from collections.abc import Collection, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import HEADING_DIGITS
from tradeloom.functions.codes import in_years
from tradeloom.operators import dimensions
from tradeloom.operators.frames import union_with_label
from tradeloom.operators.netting import net_trade
from tradeloom.operators.totals import fact_totals, lookup_totals
from tradeloom.schemas import DIMENSIONS, FACTS, FILING_KEYS
from tradeloom.session import run_concurrently
from tradeloom.sources.dealing import (
    PartitionedRows,
    build_partitioner,
    on_disk,
    undealt,
)
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import PartitionLayout, Outputs

log = logging.getLogger(__name__)


def summarise(
    inputs: Inputs, outputs: Outputs, palette: Sequence[str] = dimensions.PALETTE
) -> None:
    """Publish all dimension and fact tables, using the consolidated table in the output root."""
    consolidated = outputs.consolidated_trade().check().scan()
    publish_dimensions(inputs, outputs, palette=palette)
    publish_facts(consolidated, outputs)


def publish_dimensions(
    inputs: Inputs,
    outputs: Outputs,
    names: Iterable[str] = tuple(DIMENSIONS),
    palette: Sequence[str] = dimensions.PALETTE,
) -> None:
    """Write the given dimension tables and warn about duplicate keys in their lookup tables."""
    tables = {name: build_dimension(inputs, name, palette) for name in names}
    writes = [
        partial(replace(outputs.dimension(name), schema=df.schema).write, df)
        for name, df in tables.items()
    ]
    run_concurrently(
        outputs.spark, [*writes, partial(_warn_duplicate_keys, inputs, set(tables))]
    )


def build_dimension(
    inputs: Inputs, name: str, palette: Sequence[str] = dimensions.PALETTE
) -> DataFrame:
    """Build a dimension table lazily from the lookup tables."""
    if name not in DIMENSIONS:
        raise ValueError(
            f"unknown dimension {name!r}; expected one of {', '.join(DIMENSIONS)}"
        )
    if name == "countries":
        return inputs.countries()
    if name == "commodities":
        return dimensions.commodities(inputs.product_codes())
    headings = dimensions.headings(inputs.product_codes())
    if name == "communities":
        return dimensions.communities(headings, inputs.product_names(), palette)
    return dimensions.short_names(headings, inputs.product_names())


def _warn_duplicate_keys(inputs: Inputs, published: set[str]) -> None:
    duplicates = {}
    if published - {"countries"}:
        duplicates["product_codes"] = dimensions.find_duplicate_codes(
            inputs.product_codes()
        )
    if published - {"countries", "commodities"}:
        duplicates["hs_product_names"] = dimensions.find_duplicate_name_codes(
            inputs.product_names()
        )
    if not duplicates:
        return
    per_lookup = (
        union_with_label(duplicates, "lookup")
        .groupBy("lookup")
        .agg(F.count("*"), F.min("code"))
    )
    for lookup, count, example in per_lookup.collect():
        log.warning(
            "%s repeats %d keys, such as %r; the smallest entry counts",
            lookup,
            count,
            example,
        )


def publish_facts(
    consolidated: DataFrame, outputs: Outputs, years: Collection[int] | None = None
) -> None:
    """Write the seven fact tables for all or selected years, using the stored dimensions.

    Rows are partitioned by filing key once, then netted and aggregated within partitions. Each
    table is rolled up from the smallest table that has its keys: two from `yrpc`, four from `yrc`.
    """

    def write_fact(name: str, rows: DataFrame | PartitionedRows) -> None:
        outputs.fact(name).write(rows, years)

    def roll_up(facts: PartitionedRows, name: str) -> PartitionedRows:
        return facts.transform(partial(fact_totals, name=name))

    def write_product_rollups(yrpc: PartitionedRows, stack: ExitStack) -> None:
        yrc = outputs.fact("yrc").store(roll_up(yrpc, "yrc"), years, stack)
        tables = {
            "yr": roll_up(yrc, "yr"),
            # Aggregating across reporters needs a shuffle. A scan uses fewer tasks, so partial
            # aggregation leaves less data to shuffle.
            "yc": fact_totals(outputs.fact("yrc").scan(years), "yc"),
            **{
                name: yrc.transform(partial(lookup_totals, dimension=lookup, name=name))
                for name, lookup in lookups.items()
            },
        }
        run_concurrently(
            outputs.spark, [partial(write_fact, *item) for item in tables.items()]
        )

    lookups = {
        "yr_groups": outputs.dimension("commodities").read(),
        "yr_communities": outputs.dimension("communities").read(),
    }
    with ExitStack() as stack:
        yrpc = _store_net_trade(consolidated, outputs, years, stack)
        jobs = [
            partial(write_fact, "yrp", roll_up(yrpc, "yrp")),
            partial(write_product_rollups, yrpc, stack),
        ]
        run_concurrently(outputs.spark, jobs)


def _store_net_trade(
    consolidated: DataFrame,
    outputs: Outputs,
    years: Collection[int] | None,
    stack: ExitStack,
) -> PartitionedRows:
    table = outputs.fact("yrpc")
    df = consolidated.where(F.col("aggregate_level") == HEADING_DIGITS)
    if outputs.layout is not PartitionLayout.BY_REPORTER:
        return table.store(undealt(df).transform(net_trade), years, stack)
    # Persist to avoid reading the input twice, since rows are counted before they are partitioned.
    with on_disk(df if years is None else df.where(in_years(years))) as df:
        return table.store(
            build_partitioner(df, FILING_KEYS)(df).transform(net_trade), years, stack
        )


def read_facts(
    outputs: Outputs, years: Collection[int] | None = None
) -> dict[str, DataFrame]:
    """Read the seven stored fact tables for all or selected years, keyed by table name."""
    reads = [partial(outputs.fact(name).scan, years) for name in FACTS]
    return dict(zip(FACTS, run_concurrently(outputs.spark, reads)))
