"""A distributed key-to-vector table that is never collected to the driver.

Keys are partitioned into shards, whose number grows with the corpus. They are shuffled as *packed
rows*, each holding many keys and vectors for one `address`, which is far cheaper than one row per
key. Vectors are summed in double precision and packed in single precision.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.llm import arrays
from tradeloom.sources.scratch import ScratchTable

KEY, COMPONENT = "<i8", "<f4"
PACKED_VECTORS_SCHEMA = "address long, keys binary, vectors binary"
_KEYS_PER_PACKED_ROW = 128
# Target number of key occurrences per shard.
_SHARD_KEYS = 1 << 18
# Number of waves, and the shard count up to which one wave is used as extra jobs aren't worthwhile.
_WAVES, _ONE_WAVE_SHARDS = 3, 8
# Tokens per task in a wave: tens of megabytes, enough to amortize task startup.
_TASK_TOKENS = 1 << 22

BlockFunction = Callable[[pa.RecordBatch], pa.Table]


class VectorTable:
    """Vectors of length `width` for a materialized `df` whose `keys` are packed 64-bit integers.

    Each row has `n_rare` keys for its `n_tokens` tokens.

    Rows are joined to the table in *waves*, sequential batches of whole blocks. Each wave's shuffle
    files are released before the next starts, so only one wave's are on disk at a time.
    """

    def __init__(self, width: int, df: DataFrame):
        quantiles = [wave / _WAVES for wave in range(1, _WAVES)]
        num_occurrences, num_tokens, boundaries, max_block = df.agg(
            F.sum("n_rare"),
            F.sum("n_tokens"),
            F.percentile_approx("block", quantiles),
            F.max("block"),
        ).first()
        self.width = width
        self.shards = num_occurrences // _SHARD_KEYS + 1
        self._borders = sorted(
            {-1, max_block, *(boundaries if self.shards > _ONE_WAVE_SHARDS else [])}
        )
        min_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism, 2 * self.shards
        )
        self._tasks = max(
            min_tasks, num_tokens // (len(self._borders) - 1) // _TASK_TOKENS + 1
        )
        self._stored: ScratchTable | None = None

    def store(self, packed: DataFrame) -> None:
        """Materialize packed rows of distinct keys. Those addressed to a shard become the table."""
        self._stored = _replace_table(self._stored, ScratchTable(packed))

    def update(self, df: DataFrame, func: BlockFunction) -> DataFrame:
        """Apply `func` to each block, then sum, store and return the resulting packed vectors."""
        sums = None
        for packed in self.map_waves(df, func, PACKED_VECTORS_SCHEMA):
            combined = packed.union(sums.rows) if sums else packed
            sums = _replace_table(
                sums,
                ScratchTable(sum_packed_vectors(self._dealt(combined), self.width)),
            )
        self._stored = _replace_table(self._stored, sums)
        return sums.rows

    def widen(self, entries: DataFrame) -> None:
        """Extend each vector with the columns after `key` in `entries`, or zeros if unmatched."""
        width = self.width
        extra_width = len(entries.columns) - 1
        num_shards = self.shards

        def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, *components = (column.to_numpy() for column in batch.columns)
                yield pack(keys % num_shards, keys, np.column_stack(components))

        def widen_shard(shard: pa.Table, shard_entries: pa.Table) -> pa.Table:
            keys, vectors = unpack_vectors(shard, width)
            widened = np.hstack(
                [vectors, _lookup_vectors(keys, shard_entries, extra_width)]
            )
            return pa.table(pack(keys % num_shards, keys, widened))

        packed = self._dealt(
            entries.mapInArrow(pack_entries, PACKED_VECTORS_SCHEMA)
        ).groupBy("address")
        self.store(
            self._by_shard()
            .cogroup(packed)
            .applyInArrow(widen_shard, PACKED_VECTORS_SCHEMA)
        )
        self.width += extra_width

    def map_waves(
        self, df: DataFrame, func: BlockFunction, schema: StructType | str
    ) -> Iterator[DataFrame]:
        """Apply `func` to each `block` of rows, yielding one DataFrame per wave.

        `func` receives the rows with the packed `vectors` for their `keys` (zeros for missing
        keys). It runs in the Python worker that does the lookup, so a task needs only one worker.
        """
        for lower, upper in pairwise(self._borders):
            yield self._map(
                df.where(F.col("block").between(lower + 1, upper)), func, schema
            )

    def _map(
        self, df: DataFrame, func: BlockFunction, schema: StructType | str
    ) -> DataFrame:
        """Look up vectors and apply `func` to each block, deduplicating lookups within a block."""
        width, num_shards = self.width, self.shards

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch["block"].unique():
                    block_keys = batch["keys"].filter(pc.equal(batch["block"], block))
                    keys = pd.unique(arrays.from_binary(block_keys, KEY)[0])
                    packed = pack(keys % num_shards, keys, np.empty((len(keys), 0)))
                    yield packed.append_column("block", pa.repeat(block, len(packed)))

        def lookup_keys(requests: pa.Table, shard: pa.Table) -> pa.Table:
            (requested, _), (keys, vectors) = unpack_vectors(
                requests, 0
            ), unpack_vectors(shard, width)
            sizes = pc.binary_length(requests["keys"]).to_numpy() // requested.itemsize
            blocks = np.repeat(requests["block"].to_numpy(), sizes)
            indices = pd.Index(keys).get_indexer(requested)
            found = indices >= 0
            return pa.table(
                pack(blocks[found], requested[found], vectors[indices[found]])
            )

        def attach_vectors(block: pa.Table, responses: pa.Table) -> pa.RecordBatch:
            block_keys, offsets = arrays.from_binary(
                block["keys"].combine_chunks(), KEY
            )
            components = _lookup_vectors(block_keys, responses, width).ravel()
            enriched = block.append_column(
                "vectors", arrays.as_binary(components, offsets * width)
            )
            return enriched.combine_chunks().to_batches()[0]

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return func(attach_vectors(block, responses))

        keys_df = df.select("block", "keys").coalesce(self._tasks)
        requests = self._dealt(
            keys_df.mapInArrow(build_requests, f"{PACKED_VECTORS_SCHEMA}, block long")
        ).groupBy("address")
        responses = self._dealt(
            requests.cogroup(self._by_shard()).applyInArrow(
                lookup_keys, PACKED_VECTORS_SCHEMA
            )
        )
        by_block = (
            self._dealt(df, "block")
            .groupBy("block")
            .cogroup(responses.groupBy("address"))
        )
        return by_block.applyInArrow(process_block, schema)

    def _by_shard(self) -> GroupedData:
        return self._dealt(self._stored.rows.where(F.col("address") >= 0)).groupBy(
            "address"
        )

    def _dealt(self, df: DataFrame, column: str = "address") -> DataFrame:
        """Repartition by workload. Spark's size-based partitioning would over-split packed rows."""
        return df.repartition(self._tasks, column)


def _lookup_vectors(
    requested_keys: np.ndarray, packed: pa.Table, width: int
) -> np.ndarray:
    """Return each requested key's vector from `packed`, or zeros if missing. Keys may repeat."""
    keys, vectors = unpack_vectors(packed, width)
    codes, unique_keys = pd.factorize(np.concatenate([keys, requested_keys]))
    lookup = np.zeros((len(unique_keys), width), COMPONENT)
    lookup[codes[: len(keys)]] = vectors
    return lookup.take(codes[len(keys) :], axis=0)


def _replace_table(
    old_table: ScratchTable | None, new_table: ScratchTable
) -> ScratchTable:
    if old_table:
        old_table.discard()
    return new_table


def pack(
    addresses: np.ndarray, keys: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Pack keys and their vectors into rows grouped by destination address."""
    # Encoding addresses as narrow integers allows a linear-time radix sort.
    codes, unique_addresses = pd.factorize(addresses, size_hint=256)
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(unique_addresses))), kind="stable"
    )
    components = vectors.astype(COMPONENT, copy=False).take(order, axis=0).ravel()
    address_offsets = arrays.lengths_to_offsets(np.bincount(codes))
    offsets = np.union1d(address_offsets, np.arange(0, len(keys), _KEYS_PER_PACKED_ROW))
    return pa.record_batch(
        {
            "address": addresses[order[offsets[:-1]]],
            "keys": arrays.as_binary(keys[order], offsets),
            "vectors": arrays.as_binary(components, offsets * vectors.shape[1]),
        }
    )


def unpack_vectors(packed: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into a key array and a matrix of vectors."""
    keys, _ = arrays.from_binary(packed["keys"].combine_chunks(), KEY)
    vectors, _ = arrays.from_binary(packed["vectors"].combine_chunks(), COMPONENT)
    return keys, vectors.reshape(len(keys), width)


def sum_by_key(keys: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of each key's vectors."""
    codes, unique_keys = pd.factorize(keys)
    return unique_keys, np.column_stack(
        [np.bincount(codes, column) for column in vectors.T]
    )


def sum_packed_vectors(packed: DataFrame, width: int) -> DataFrame:
    """Sum vectors by address and key, and return the result as packed rows."""

    def sum_group(group: pa.Table) -> pa.Table:
        keys, sums = sum_by_key(*unpack_vectors(group, width))
        return pa.table(
            pack(np.full(len(keys), group["address"][0].as_py()), keys, sums)
        )

    return packed.groupBy("address").applyInArrow(sum_group, PACKED_VECTORS_SCHEMA)
