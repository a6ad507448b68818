"""Lookup helpers for tables that are too large to broadcast.

The most frequent keys would skew a join, so they are broadcast and looked up locally. A fixed-size
Bloom filter can rule out most missing keys. Only the remaining keys are shuffled to the table's
shards.
"""

from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filter size in 64-bit words (4 MB in total). A key's low bits select the word.
_BLOOM_FILTER_WORDS = 1 << 19
# Offsets of the 6-bit fields in a key that each select a bit within that word.
_BLOOM_FILTER_SHIFTS = (24, 30, 36, 42)


def collect_most_frequent(df: DataFrame, size: int) -> pa.Table:
    """Collect a materialized table's top `size` rows by `count`, breaking ties by smallest `key`.

    Rows are first filtered by a count threshold taken from a histogram of a few hundred buckets.
    Otherwise, every partition would send its own top rows to a single merge task.
    """
    histogram = df.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count"), F.count("*")
    )
    min_count, cumulative_rows = 0, 0
    for _, min_count, bucket_rows in sorted(histogram.collect(), reverse=True):
        if (cumulative_rows := cumulative_rows + bucket_rows) >= size:
            break
    candidates = df.where(F.col("count") >= min_count)
    return candidates.orderBy(F.desc("count"), "key").limit(size).toArrow()


class HotEntries:
    """A broadcast lookup table of up to `size` rows with the highest `count`, indexed by `key`."""

    def __init__(self, df: DataFrame, size: int):
        top_rows = collect_most_frequent(df, size)
        columns = {name: top_rows[name].to_numpy() for name in top_rows.column_names}
        self._columns = df.sparkSession.sparkContext.broadcast(columns)

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns.value[name]

    def __len__(self) -> int:
        return len(self["key"])

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self["key"])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is absent."""
        return self._index.get_indexer(keys)


class KeyBloomFilter:
    """A broadcast Bloom filter over hashed keys. More keys only raise the false positive rate."""

    def __init__(self, df: DataFrame):
        masks = [
            F.expr(f"shiftleft(1L, int((key >> {shift}) & 63))")
            for shift in _BLOOM_FILTER_SHIFTS
        ]
        nonzero_words = (
            df.groupBy(F.col("key").bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("word"))
            .agg(
                F.bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)).alias(
                    "bits"
                )
            )
            .toArrow()
        )
        words = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = df.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or,
            (1 << ((keys >> shift) & 63) for shift in _BLOOM_FILTER_SHIFTS),
        )
        return (self._words.value[keys & (_BLOOM_FILTER_WORDS - 1)] & masks) == masks
