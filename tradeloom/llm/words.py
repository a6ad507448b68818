"""Split blocks of texts into words within tasks, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import arrays
from tradeloom.session import preferring
from tradeloom.sources.scratch import materialize

# Bytes of text processed at once. The intermediate arrays are tens of times larger.
BLOCK_BYTES = 2 << 20
# Per-row overhead in bytes, so that a block of empty texts is also bounded.
_ROW_BYTES = 256
# Number of partial counts a task buffers before aggregating and emitting them.
_MAX_BUFFERED_COUNTS = 1 << 20
_SMALL_BATCH_CONF = {
    # A task and its Python worker each hold several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Vectored I/O reads a row group's texts at once, and its threads retain buffers of that size.
    "parquet.hadoop.vectored.io.enabled": "false",
}


class Words:
    """The words in a block of texts, as UTF-8 byte slices. `lower` lowercases ASCII letters."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.text_offsets = arrays.from_binary(
            pc.ascii_lower(texts) if lower else texts
        )
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return arrays.hash_slices(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, first-word indices and per-text offsets of `width`-word n-grams."""
        counts = np.maximum(self.counts - width + 1, 0)
        start_indices = arrays.concat_ranges(self.offsets[:-1], counts)
        num_windows = max(len(self.starts) - width + 1, 0)
        hashes = arrays.hash_tuples(
            self.hashes[shift : shift + num_windows] for shift in range(width)
        )
        return hashes[start_indices], start_indices, arrays.lengths_to_offsets(counts)

    def framed(
        self, prefix: list[int], suffix: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes with `prefix` and `suffix` markers around each text, and offsets."""
        offsets = arrays.lengths_to_offsets(self.counts + len(prefix) + len(suffix))
        tokens = np.empty(offsets[-1], np.int64)
        tokens[offsets[:-1, None] + np.arange(len(prefix))] = prefix
        tokens[arrays.concat_ranges(offsets[:-1] + len(prefix), self.counts)] = (
            self.hashes
        )
        tokens[offsets[1:, None] + np.arange(-len(suffix), 0)] = suffix
        return tokens, offsets


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def iter_blocks(values: pa.Array, block_size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield texts, binary values or lists in size-bounded blocks, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy() + _ROW_BYTES
    return (
        values[block_slice] for block_slice in arrays.batch_slices(sizes, block_size)
    )


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the off-heap memory used to read texts and pass them to Python."""
    return preferring(spark, _SMALL_BATCH_CONF)


def map_blocks(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to `column` one block at a time, producing a column of `return_type`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused, so this one may still hold memory freed by an earlier step.
        _release_memory()
        for batch in batches:
            yield from map(func, iter_blocks(batch))

    # Mark the UDF nondeterministic so Spark doesn't duplicate it into filters on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(column)


def count_items(
    docs: DataFrame, extract_items: Callable[[pa.Array], pa.Array], key_type: str
) -> DataFrame:
    """Materialize a `key` and `count` per distinct item in the texts, pre-aggregating in tasks."""

    def merge_counts(counts: list[pa.Array]) -> list[pa.RecordBatch]:
        _release_memory()
        table = pa.Table.from_struct_array(pa.chunked_array(counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return (
            sums.select(["values", "counts_sum"])
            .rename_columns(["key", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        buffer = []
        for batch in batches:
            for block in iter_blocks(batch["text"]):
                buffer.append(pc.value_counts(extract_items(block)))
                if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                    yield from merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)
            buffer = []
        _release_memory()

    partial_counts = docs.select("text").mapInArrow(
        count_partition, f"key {key_type}, count long"
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def _release_memory() -> None:
    """Return freed memory to the OS, since Arrow and NumPy cannot reuse each other's."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
