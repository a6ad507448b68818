"""Read and write large numbers of Parquet partitions on a mounted file system using Arrow.

Without its native library, Hadoop spawns a `chmod` process for every local file and directory it
creates, which costs far more than writing one reporter-year of rows. Spark still shuffles and sorts
the rows, but its tasks open the files directly. This module never overwrites existing data.
"""

import json
import os
import shutil
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tradeloom.sources.locations import (
    Location,
    format_partition_dir,
    parse_partition_values,
)

FILE_METADATA = StructType(
    [StructField("file_path", StringType()), StructField("file_size", LongType())]
)
ROW_INDEX = StructField("row_index", LongType())

# Target row counts for a Parquet row group and for an Arrow batch returned to Spark.
_GROUP_ROWS, _BATCH_ROWS = 1 << 19, 1 << 15
# Maximum number of batches to buffer, regardless of their row count.
_MAX_BATCHES_PER_CHUNK = 512
# Target input bytes per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPEN_BYTES = 32 << 20, 4 << 10
# Serialise directory traversal, since concurrent threads spend their time contending for the GIL.
_listing_lock = Lock()


def add_folders(rows: DataFrame, location: Location, folders: Sequence[str]) -> None:
    """Append a new file for each run of consecutive rows with the same partition values.

    Each task attempt writes to its own hidden staging directory. Only attempts accepted by Spark
    are committed, once all tasks finish, so retries cannot create duplicates. An attempt uses
    numbered directories and a path manifest so that tasks don't each build a partition tree.
    """
    root = location.mounted_path
    staging_dir = f"{root}/_drafts-{uuid4().hex}"
    file_schema = to_arrow_schema(rows.drop(*folders).schema.toNullable())

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, paths = uuid4().hex, []
        for index, (path, slices) in enumerate(
            groupby(_split_by_partition(batches, file_schema), itemgetter(0))
        ):
            paths.append(path)
            os.makedirs(output_dir := f"{staging_dir}/{attempt_id}/{index}")
            file_path = f"{output_dir}/part-{index:05d}-{attempt_id}.snappy.parquet"
            with (
                pa.output_stream(file_path, None, buffer_size=1 << 16) as file,
                pq.ParquetWriter(file, file_schema, store_schema=False) as writer,
            ):
                for chunk in _chunk_batches(slices, _GROUP_ROWS):
                    writer.write_table(
                        pa.Table.from_batches([batch for _, batch in chunk])
                    )
        if paths:
            Path(staging_dir, attempt_id, "paths.json").write_text(json.dumps(paths))
            yield pa.record_batch({"attempt": [attempt_id]})

    os.makedirs(staging_dir)
    try:
        reordered_df = rows.select(*folders, *file_schema.names)
        for (attempt_id,) in reordered_df.mapInArrow(
            write_batches, "attempt string"
        ).collect():
            with _listing_lock:
                _commit_task_attempt(f"{staging_dir}/{attempt_id}", root)
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)
    Path(root, "_SUCCESS").touch()


def scan_partitions(
    location: Location,
    schema: StructType,
    folders: Sequence[str],
    only: Sequence[str] = (),
) -> DataFrame:
    """Read all partitions, or just the partition paths listed in `only`.

    The schema may also include the `FILE_METADATA` and `ROW_INDEX` fields.
    """
    root = location.mounted_path
    sc = location.spark.sparkContext
    schema = schema.toNullable()
    output_schema = to_arrow_schema(schema)
    path_fields = [
        field
        for field in output_schema
        if field.name in (*folders, *FILE_METADATA.names)
    ]
    has_row_index = ROW_INDEX.name in output_schema.names
    file_schema = pa.schema(
        [f for f in output_schema if f not in path_fields and f.name != ROW_INDEX.name]
    )

    def iter_file_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, pa.RecordBatch]]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            metadata = file | parse_partition_values(os.path.dirname(file["file_path"]))
            offset = 0
            for file_batch in _read_file(f"{root}/{file['file_path']}", file_schema):
                if has_row_index:
                    columns = [
                        *file_batch.columns,
                        pa.array(offset + np.arange(len(file_batch))),
                    ]
                    file_batch = pa.record_batch(
                        columns, [*file_schema.names, ROW_INDEX.name]
                    )
                    offset += len(file_batch)
                yield metadata, file_batch

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(iter_file_batches(batches), _BATCH_ROWS):
            metadata, file_batches = zip(*chunk)
            table = pa.Table.from_batches(file_batches).combine_chunks()
            batch_indices = np.repeat(
                np.arange(len(file_batches)), [len(batch) for batch in file_batches]
            )
            for field in path_fields:
                column = pa.array([entry[field.name] for entry in metadata]).cast(
                    field.type
                )
                table = table.append_column(field, column.take(batch_indices))
            yield from table.select(output_schema.names).to_batches()

    prefixes = [f"{path}/" for path in only] or [""]
    with _listing_lock:
        files = [file for prefix in prefixes for file in _list_data_files(root, prefix)]
    files.sort(key=itemgetter(1))
    scan_cost = sum(size + _OPEN_BYTES for _, size in files)
    num_tasks = (
        min(len(files), max(sc.defaultParallelism, scan_cost // _TASK_BYTES)) or 1
    )
    splits_rdd = sc.parallelize(
        [files[task::num_tasks] for task in range(num_tasks)], num_tasks
    )
    return location.spark.createDataFrame(
        splits_rdd.flatMap(iter), FILE_METADATA
    ).mapInArrow(read_files, schema)


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], file_schema: pa.Schema
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries and yield (partition path, batch) pairs.

    The columns preceding those in `file_schema` are the partition columns.
    """
    for batch in filter(len, batches):
        partition_keys = batch.select(range(batch.num_columns - len(file_schema)))
        codes = [
            column.dictionary_encode("encode").indices
            for column in partition_keys.columns
        ]
        starts = np.flatnonzero(np.diff(np.stack(codes), prepend=-1).any(axis=0))
        rows = batch.select(file_schema.names).cast(file_schema)
        bounds = pairwise([*starts, len(batch)])
        for values, (start, end) in zip(
            partition_keys.take(starts).to_pylist(), bounds
        ):
            yield "/".join(
                format_partition_dir(*item) for item in values.items()
            ), rows[start:end]


def _chunk_batches(keyed_batches: Iterable[tuple], rows: int) -> Iterator[list[tuple]]:
    """Group (key, batch) pairs into chunks of roughly `rows` rows, capped by batch count."""
    chunk, row_count = [], 0
    for keyed_batch in keyed_batches:
        chunk.append(keyed_batch)
        row_count += len(keyed_batch[1])
        if row_count >= rows or len(chunk) >= _MAX_BATCHES_PER_CHUNK:
            yield chunk
            chunk, row_count = [], 0
    if chunk:
        yield chunk


def _commit_task_attempt(attempt: str, root: str) -> None:
    for index, path in enumerate(json.loads(Path(attempt, "paths.json").read_text())):
        source = f"{attempt}/{index}"
        target = f"{root}/{path}"
        if os.path.isdir(target):
            (file_name,) = os.listdir(source)
            os.rename(f"{source}/{file_name}", f"{target}/{file_name}")
            continue
        if not os.path.isdir(parent := os.path.dirname(target)):
            os.makedirs(parent)
        os.rename(source, target)


def _list_data_files(root: str, prefix: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and size of each file that Spark would read."""
    for entry in list(os.scandir(f"{root}/{prefix}")):
        if entry.name.startswith(("_", ".")):
            continue
        if entry.is_dir():
            yield from _list_data_files(root, f"{prefix}{entry.name}/")
        elif size := entry.stat().st_size:
            yield prefix + entry.name, size


def _read_file(path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Read a Parquet file with `schema`. Missing columns raise instead of being null-filled."""
    with pa.OSFile(path) as file:
        parquet_file = pq.ParquetFile(file)
        if parquet_file.metadata.num_rows <= _BATCH_ROWS:
            batches = parquet_file.read(use_threads=False).to_batches()
        else:
            batches = parquet_file.iter_batches(_BATCH_ROWS, use_threads=False)
        for batch in batches:
            yield (
                batch
                if batch.schema == schema
                else batch.select(schema.names).cast(schema)
            )
