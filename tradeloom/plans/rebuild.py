"""Build a full release (harmonisation and summary) in one root, plus its stats and manifest."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import DEFAULT_RULES, SourceRules
from tradeloom.functions.values import total_or_zero
from tradeloom.operators.frames import union_with_label
from tradeloom.plans.harmonisation import harmonise
from tradeloom.plans.summary import publish_dimensions, publish_facts
from tradeloom.schemas import PARTITION_COLUMNS, MEASURES, VALUE
from tradeloom.session import run_concurrently
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import Outputs
from tradeloom.sources.tables import Table


def rebuild(
    inputs: Inputs,
    outputs: Outputs,
    years: Collection[int] | None = None,
    rules: SourceRules = DEFAULT_RULES,
) -> None:
    """Overwrite all sixteen tables. Nothing is written if any input fails schema validation."""
    inputs.check_release_tables()
    harmonise(inputs, outputs, years, rules)
    publish_dimensions(inputs, outputs)
    publish_facts(outputs.consolidated_trade().scan(), outputs)


def collect_table_stats(outputs: Outputs) -> DataFrame:
    """Return the `row_count` and `total_usd` of each stored table in a release."""

    def compute_stats(table: Table) -> DataFrame:
        df = table.scan()
        return df.agg(*_table_aggregates(df))

    return _measure_tables(outputs, compute_stats)


def publish_manifest(outputs: Outputs) -> DataFrame:
    """Write and return a manifest of the non-empty leaf partitions in a release.

    Each entry is identified by its table and partition values, with null for partition columns the
    table doesn't use. It records the row count, USD total, file count and size in bytes.
    """

    def compute_stats(table: Table) -> DataFrame:
        df = table.scan(with_files=True)
        partition_columns = table.stored_folders()
        # Count each file at its first row to avoid a shuffle by file.
        file_size = F.when(F.col("row_index") == 0, F.col("file_size"))
        file_exprs = [
            F.count(file_size).alias("file_count"),
            F.sum(file_size).alias("size_bytes"),
        ]
        missing_columns = {
            name: F.lit(None)
            for name in ("source", *PARTITION_COLUMNS)
            if name not in partition_columns
        }
        return (
            df.groupBy(*partition_columns)
            .agg(*_table_aggregates(df), *file_exprs)
            .where(F.col("file_count") > 0)
            .withColumns(missing_columns)
        )

    return outputs.manifest().write(_measure_tables(outputs, compute_stats)).read()


def _measure_tables(
    outputs: Outputs, stats_fn: Callable[[Table], DataFrame]
) -> DataFrame:
    tables = outputs.release()
    stats_dfs = run_concurrently(
        outputs.spark, [partial(stats_fn, table) for table in tables.values()]
    )
    return union_with_label(dict(zip(tables, stats_dfs)), "table_name")


def _table_aggregates(df: DataFrame) -> list[Column]:
    sum_exprs = [
        total_or_zero(name) for name in (VALUE, *MEASURES) if name in df.columns
    ]
    total_usd = sum(sum_exprs) if sum_exprs else F.lit(None).cast("double")
    return [F.count("*").alias("row_count"), total_usd.alias("total_usd")]
