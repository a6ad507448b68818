"""Skew-aware repartitioning by reporter partition key, done once for all downstream tables.

Aggregations whose grouping keys include the partition columns need no further shuffle, and neither
do reporter-partitioned writes. Skewed keys that would overload one task are excluded, so they still
benefit from partial aggregation before a shuffle and their writes are still split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.values import total_or_zero
from tradeloom.session import get_advisory_partition_bytes

# Estimated row size, counted against the advisory partition size. This is about 3x a row's shuffle
# size, because a task holds rows in the aggregation's two hash tables and in the write's sort.
_ROW_BYTES = 64
# Null and empty keys hash differently but share a partition directory, so they are also excluded.
_NULL_PLACEHOLDER = 0


@dataclass(frozen=True)
class PartitionedRows:
    """A dataset split into two DataFrames with disjoint partition keys.

    In `placed`, rows with the same key are co-located in one Spark partition. `loose` has no
    partitioning guarantee and holds the rows matching `is_loose`, which is None if there are none.
    """

    placed: DataFrame
    loose: DataFrame
    is_loose: Column | None

    def transform(
        self, func: Callable[..., DataFrame], *others: PartitionedRows
    ) -> PartitionedRows:
        """Apply `func` to this dataset and co-partitioned `others`. It must not mix partition keys."""
        inputs = (self, *others)
        placed_df = func(*[dataset.placed for dataset in inputs])
        return replace(
            self, placed=placed_df, loose=func(*[dataset.loose for dataset in inputs])
        )

    def where(self, condition: Column) -> PartitionedRows:
        """Filter rows by a condition, preserving the partitioning."""
        return self.transform(lambda df: df.where(condition))

    def rows(self) -> DataFrame:
        """Return the union of both DataFrames."""
        return self.placed.unionByName(self.loose)


def build_partitioner(
    rows: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], PartitionedRows]:
    """Count rows per key and return a function that partitions `rows` or any subset consistently.

    The partition count scales with the row count to keep task size bounded. Only excluded keys are
    collected to the driver, and there is at most one of those per task's worth of rows.
    """
    spark = rows.sparkSession
    rows_per_task = max(1, get_advisory_partition_bytes(spark) // _ROW_BYTES)
    has_blank_key = F.greatest(*[F.concat_ws("", key) == "" for key in keys])
    key_hash = F.when(has_blank_key, _NULL_PLACEHOLDER).otherwise(F.xxhash64(*keys))

    key_counts = rows.groupBy(key_hash.alias("folder")).count()
    is_eligible = (F.col("count") <= rows_per_task) & (
        F.col("folder") != _NULL_PLACEHOLDER
    )
    eligible_row_count, excluded_hashes = key_counts.agg(
        total_or_zero("count", is_eligible),
        F.collect_list(F.when(~is_eligible, F.col("folder"))),
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, eligible_row_count // rows_per_task + 1
    )
    is_excluded = key_hash.isin(excluded_hashes) if excluded_hashes else F.lit(False)

    def partition_rows(df: DataFrame) -> PartitionedRows:
        repartitioned_df = df.where(~is_excluded).repartition(num_partitions, *keys)
        return PartitionedRows(
            repartitioned_df,
            df.where(is_excluded),
            is_excluded if excluded_hashes else None,
        )

    return partition_rows


def undealt(rows: DataFrame) -> PartitionedRows:
    """Wrap rows without repartitioning them, for tables that are not partitioned by reporter."""
    return PartitionedRows(rows.limit(0), rows, F.lit(True))


@contextmanager
def on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist rows to executor disks, preserving their partitioning.

    This uses no storage memory, and Spark recomputes any lost partitions.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
