"""Exact set-similarity join that links groups within candidate buckets (`crowd`) of any size.

Elements that occur in only one group are dropped first. That alone prunes sets which share only a
common passage. The rest of each bucket is partitioned into blocks of bounded size, and each pair of
blocks (a tile) that could yield a new link is processed in one task. The task computes all overlaps
by matrix multiplication and returns only the edges needed to preserve the connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays
from tradeloom.llm.rows import join_aggregate
from tradeloom.networks.pieces import component_roots
from tradeloom.sources.scratch import materialize

BLOCK_ELEMENTS = 1 << 19
# Fixed cost added to each set's element count, which caps a block at about a thousand sets.
_SET_OVERHEAD = 512
# Number of distinct elements per matrix multiplication.
_CHUNK_SIZE = 2048


def meets_jaccard_threshold(
    overlap: Column | np.ndarray, summed_sizes: Column | np.ndarray, similarity: float
) -> Column | np.ndarray:
    """Check whether the Jaccard similarity reaches the threshold, using integer arithmetic."""
    threshold = Fraction(similarity).limit_denominator(10**6)
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


def find_cross_group_links(
    members: DataFrame,
    sets: DataFrame,
    similarity: float,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return links `(a, b)` that connect any two groups with similar sets in the same bucket.

    `members` has distinct rows of `crowd` (the bucket id), `node` and `group`, and `sets` has each
    `node`'s `elements`. A bucket's id should be that of its largest group, whose members are then
    never compared with each other.
    """
    members = _filter_cross_group_keys(materialize(members), "crowd")
    nodes = members.select("node", "group").distinct()
    pruned = _shared_elements(sets.join(nodes, "node"))
    n_shared = F.size("elements").cast("long")
    candidates = materialize(
        pruned.where(
            meets_jaccard_threshold(n_shared, F.col("size") + n_shared, similarity)
        )
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, similarity)

    tiles = _assign_tiles(members.join(candidates, "node"), block_elements)
    return tiles.groupBy("crowd", "low", "high").applyInArrow(
        link_tile, "a long, b long"
    )


def _filter_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one group."""
    is_cross_group = (F.min("group") < F.max("group")).alias("several")
    return join_aggregate(
        df, df.groupBy(key).agg(is_cross_group).where("several"), key, "left_semi"
    )


def _shared_elements(sets: DataFrame) -> DataFrame:
    """Return each `node`'s original set `size` and the `elements` it shares with another group."""
    size = F.size("elements").cast("long").alias("size")
    node_elements = sets.select("node", "group", size, "elements")
    node_elements = node_elements.select(
        "node", "group", "size", F.explode("elements").alias("element")
    )
    shared = _filter_cross_group_keys(node_elements, "element")
    return shared.groupBy("node", "size").agg(
        F.collect_list("element").alias("elements")
    )


def _assign_tiles(members: DataFrame, block_elements: int) -> DataFrame:
    """Assign each member a `block` and replicate it to every block pair `(low, high)` it is in.

    Blocks of the group matching the bucket id come last, and pair only with other groups' blocks.
    """
    is_outer = F.col("group") != F.col("crowd")
    weight = F.size("elements") + _SET_OVERHEAD

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_elements)

    block_counts = members.groupBy("crowd").agg(
        count_blocks(is_outer).alias("outer"), count_blocks(~is_outer).alias("inner")
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    block = F.when(is_outer, F.pmod(node_hash, n_outer)).otherwise(
        n_outer + F.pmod(node_hash, n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    replicated = (
        join_aggregate(members, block_counts.where(n_outer > 0), "crowd")
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
    )
    tile_keys = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return replicated.select("crowd", *tile_keys, "block", "group", "size", "elements")


def _find_tile_links(tile: pa.Table, similarity: float) -> pa.Table:
    block_ids = tile["block"].to_numpy()
    sizes = tile["size"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[key][0].as_py()) for key in ("low", "high")
    )
    sets = tile["elements"].combine_chunks()
    overlaps = _intersection_sizes(sets.take(left), sets.take(right))
    is_similar = meets_jaccard_threshold(
        overlaps, sizes[left, None] + sizes[right], similarity
    )

    group_ids, group_codes = np.unique(tile["group"].to_numpy(), return_inverse=True)
    left_idx, right_idx = np.nonzero(is_similar)
    roots = group_ids[
        component_roots(
            len(group_ids), group_codes[left[left_idx]], group_codes[right[right_idx]]
        )
    ]
    return pa.table(
        {"a": group_ids[roots != group_ids], "b": roots[roots != group_ids]}
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    sides = []
    for sets in (left, right):
        elements, offsets = arrays.from_lists(sets)
        order = np.argsort(elements)
        sides.append((elements[order], arrays.segment_ids(offsets)[order], len(sets)))
    common = np.intersect1d(sides[0][0], sides[1][0])

    def build_incidence(
        chunk: np.ndarray, elements: np.ndarray, set_ids: np.ndarray, n_sets: int
    ):
        starts = np.searchsorted(elements, chunk)
        counts = np.searchsorted(elements, chunk, "right") - starts
        matrix = np.zeros((n_sets, len(chunk)), np.float32)
        matrix[
            set_ids[arrays.concat_ranges(starts, counts)],
            np.repeat(np.arange(len(chunk)), counts),
        ] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _CHUNK_SIZE):
        left_matrix, right_matrix = (
            build_incidence(common[start : start + _CHUNK_SIZE], *side)
            for side in sides
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps
