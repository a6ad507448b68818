"""Exact top-k inner product search, using one M-tree per shard of vectors.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each block
is run against each shard's tree, and only each query's top k results per shard are merged.

Input tables have an integer `vec_id` and a `vector` of integers (scored exactly) or floats. Rows
with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
treated as zero-padded. A search fails if integer scores might overflow.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tradeloom.llm import arrays
from tradeloom.llm.mtree import MTree
from tradeloom.llm.rows import materialize_with_row_ids
from tradeloom.sources.scratch import materialize

# Number of queries from a block that are batched into one tree traversal.
_TREE_SEARCH_QUERIES = 256
_ENTRY_FIELDS = (
    "page long, vec_id long, child long, radius double, parent_distance double"
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index: all M-tree entries tagged by `shard`, and the vector element type."""

    entries: DataFrame
    shards: int
    kind: str


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if it isn't finite."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, page_size: int = 64
) -> VectorIndex:
    """Build and materialize an index of all valid rows, with about `shard_rows` rows per tree."""
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")
    valid_vectors, element_type = _materialize_valid_vectors(vectors)
    num_shards = max(math.ceil(valid_vectors.count() / shard_rows), 1)

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = MTree.bulk_load(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_size
        )
        entries = pa.table({**vars(tree), "vector": arrays.rows_as_lists(tree.vector)})
        return entries.append_column(
            "shard", pa.repeat(shard["shard"][0], len(entries))
        )

    sharded = valid_vectors.withColumn(
        "shard", F.pmod(F.xxhash64("row"), F.lit(num_shards))
    ).groupBy("shard")
    entries = sharded.applyInArrow(
        build_tree, f"shard long, {_ENTRY_FIELDS}, vector array<{element_type}>"
    )
    return VectorIndex(materialize(entries), num_shards, element_type)


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to k top-scoring matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Ties go to the smaller `vec_id`. With `skip_self`, rows with the query's id are excluded.
    Duplicate vectors count as separate candidates, and duplicate queries are ranked separately.
    """
    valid_queries, element_type = _materialize_valid_vectors(queries)
    num_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
    score_sql_type = "long" if element_type == index.kind == "long" else "double"
    score_arrow_type = pa.int64() if score_sql_type == "long" else pa.float64()
    names = ["row", "query_id", "vec_id", "score"]
    schema = pa.schema(
        zip(names, [pa.int64(), pa.int64(), pa.int64(), score_arrow_type])
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard):
            return schema.empty_table()
        tree, results = _read_tree(shard), []
        for start in range(0, len(block), _TREE_SEARCH_QUERIES):
            batch = block.slice(start, _TREE_SEARCH_QUERIES)
            row_ids = batch["row"].to_numpy()
            query_ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["vector"], tree.vector.shape[1])
            hits = tree.search(vectors, k, query_ids if skip_self else None)
            columns = [
                row_ids[hits.query],
                query_ids[hits.query],
                hits.vec_id,
                hits.score,
            ]
            results.append(pa.record_batch(columns, schema=schema))
        return pa.Table.from_batches(results, schema)

    trees = index.entries.withColumn("block", _explode_range(num_blocks))
    query_blocks = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("row"), F.lit(num_blocks))
    )
    query_blocks = query_blocks.withColumn("shard", _explode_range(index.shards))
    candidates = (
        trees.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(
            search_shard,
            f"row long, query_id long, vec_id long, score {score_sql_type}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _is_finite(value: Column) -> Column:
    return F.abs(value.cast("double")) < math.inf


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _materialize_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, str]:
    """Materialize the valid rows with row ids, and return them with the vector element type."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    element_type = "long" if is_integral else "double"
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", _is_finite)
    )
    return materialize_with_row_ids(valid_df, "row"), element_type


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest, or padded or truncated to `width`."""
    values, offsets = arrays.from_lists(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[arrays.segment_ids(offsets), arrays.concat_ranges(0, lengths)] = values
    return matrix[:, :width]


def _read_tree(shard: pa.Table) -> MTree:
    entries = shard.sort_by("page")
    scalar_columns = entries.drop_columns(["shard", "block", "vector"])
    fields = {
        name: scalar_columns[name].to_numpy() for name in scalar_columns.column_names
    }
    return MTree(vector=_to_matrix(entries["vector"]), **fields)
