"""Read and write Hive-style partitioned Parquet. Partition columns must not contain nulls."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from tradeloom.session import preferring
from tradeloom.sources import mounted
from tradeloom.sources.dealing import PartitionedRows
from tradeloom.sources.locations import Location
from tradeloom.sources.reading import conform_to_schema

# Each partition directory adds write overhead, so keep even small tables spread across tasks.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}
# Year partitions without subpartitions are faster to list on the driver than with a Spark job.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200"
}
# Splitting a large shuffle partition adds a file to every directory that it writes to. Use at least
# this many shuffle partitions for reporter-partitioned tables so that Spark coalesces instead.
_REPORTER_PARTITIONS = 512


def supports_direct_io(location: Location, folders: Sequence[str]) -> bool:
    """Return whether the table is partitioned by reporter and tasks can access it without Hadoop."""
    return "reporter_iso" in folders and location.mounted_path is not None


def write_partitioned(
    data: DataFrame | PartitionedRows,
    location: Location,
    schema: StructType,
    folders: Sequence[str],
    overwrite: Literal["static", "dynamic"] | None = None,
    append: bool = False,
) -> None:
    """Write Parquet with few files per partition, sorted so that readers can skip row groups.

    Fail if the location already exists, unless `overwrite` or `append` is set.
    """
    data_fields = [field for field in schema if field.name not in folders]
    sort_keys = [field.name for field in data_fields if field.dataType != DoubleType()]
    df = _rebalance_by_partition(data, schema, folders)
    with preferring(location.spark, _PARALLEL_WRITE_SETTINGS if folders else {}):
        if supports_direct_io(location, folders) and (append or not location.exists()):
            # Sort by a single hash to avoid comparing each partition column.
            hashed_df = df.withColumn("_folder", F.xxhash64(*folders))
            sorted_df = hashed_df.sortWithinPartitions("_folder", *sort_keys).drop(
                "_folder"
            )
            mounted.add_folders(sorted_df, location, folders)
            return
        writer = df.sortWithinPartitions(*folders, *sort_keys).write.partitionBy(
            *folders
        )
        if append:
            writer = writer.mode("append")
        elif overwrite:
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", overwrite
            )
        writer.parquet(location.path)


def _rebalance_by_partition(
    data: DataFrame | PartitionedRows, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Rebalance rows by the partition columns, skipping rows that are already co-located.

    Rebalancing sends each output partition to one task but lets Spark split oversized ones, so a
    skewed reporter or year does not delay the write.
    """
    if isinstance(data, PartitionedRows):
        if "reporter_iso" not in folders:
            return _rebalance_by_partition(data.rows(), schema, folders)
        return conform_to_schema(data.placed, schema).union(
            _rebalance_by_partition(data.loose, schema, folders)
        )
    shuffle_partitions = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hint_args = (
        [max(shuffle_partitions, _REPORTER_PARTITIONS)]
        if "reporter_iso" in folders
        else []
    )
    return conform_to_schema(data, schema).hint("rebalance", *hint_args, *folders)


def read_folders(
    location: Location,
    schema: StructType,
    folders: Sequence[str],
    only: Sequence[str] = (),
) -> DataFrame:
    """Read the output of `write_partitioned`, optionally limited to the relative paths in `only`."""
    paths = [(location / path).escaped for path in only] or [location.escaped]
    reader = location.spark.read.schema(schema).option("basePath", location.path)
    with preferring(
        location.spark, {} if "reporter_iso" in folders else _DRIVER_LISTING_SETTINGS
    ):
        df = reader.parquet(*paths)
    # Spark moves partition columns to the end and reads their empty strings as null. Undo both.
    string_partition_cols = [
        name for name in folders if schema[name].dataType == StringType()
    ]
    return df.selectExpr(*schema.names).fillna("", string_partition_cols)
