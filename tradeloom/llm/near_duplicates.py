"""Near-duplicate detection with HyperMinHash.

1. Deduplicate identical texts into a single node and sketch its set of word shingles.
2. Apply LSH banding to the sketch registers so that similar nodes share a bucket. Each member is
   paired only with the bucket's smallest node (the pivot), so the pair count is linear in its size.
3. Prune unlikely pairs using the collision-corrected Jaccard estimate, then verify each node's best
   candidate on the full sets. Connected components then cluster most of the duplicates.
4. Resolve buckets that still span several groups with an exact comparison (see `set_links`), so no
   link is missed because of the bucket size or the choice of pivot.

Every link is verified on the full sets of 64-bit shingle hashes.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays, hyperminhash
from tradeloom.llm.rows import (
    join_to_docs,
    join_aggregate,
    unique_column_name,
    materialize_with_row_ids,
    text_digest,
    text_or_empty,
)
from tradeloom.llm.set_links import (
    BLOCK_ELEMENTS,
    find_cross_group_links,
    meets_jaccard_threshold,
)
from tradeloom.llm.words import Words, map_blocks
from tradeloom.networks.components import connected_components
from tradeloom.sources.scratch import materialize

# Prune a pair if its estimate is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets meet the Jaccard `similarity` threshold.

    A shingle is `shingle_words` consecutive words with ASCII letters lowercased; a shorter text
    forms a single shingle. `miss_rate` bounds the probability that a pair exactly at the threshold
    shares no LSH band. That probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must lie in (0, 1]"
            )


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest ID in the connected component, and that document is kept. The
    similarity threshold is inclusive. Null texts and texts without words are never linked. Each
    row is treated as a separate document even if its ID is duplicated, and null IDs sort last.
    """
    texts = _group_texts(docs, likeness, block_elements)
    component_ids = texts.groupBy("group").agg(F.min("doc_id").alias("first_id"))
    text_components = join_aggregate(texts, component_ids, "group").select(
        "digest", "n_shingles", "first_id"
    )
    doc_components = docs.select("doc_id", text_digest().alias("digest")).join(
        text_components, "digest"
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return doc_components.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `find_near_duplicates` component.

    The row with the smallest ID is kept, with ties broken by text digest. Documents without words
    are retained. Rows with the same ID and text are deduplicated.
    """
    texts = _group_texts(docs, likeness, block_elements)
    key_col = unique_column_name(docs, "identity")
    is_canonical_col = unique_column_name(docs, "wins")

    def build_row_key(digest: Column) -> Column:
        return F.struct(
            F.isnull("doc_id").alias("last"), "doc_id", digest.alias("digest")
        )

    canonical_keys = texts.groupBy("group").agg(
        F.min(build_row_key(F.col("digest"))).alias(key_col)
    )
    # The deduplication and the join use the same key, so the texts are shuffled only once.
    deduplicated = docs.withColumn(
        key_col, build_row_key(text_digest())
    ).dropDuplicates([key_col])
    flagged = deduplicated.join(
        canonical_keys.select(key_col, F.lit(True).alias(is_canonical_col)),
        key_col,
        "left",
    )
    return flagged.where(F.col(is_canonical_col) | ~text_or_empty().rlike(r"\S")).drop(
        key_col, is_canonical_col
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and the per-text offsets."""
    words = Words(texts, lower=True)
    padded, padded_offsets = words.framed([], [0] * (shingle_size - 1))
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingle_starts = arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
    hashes = arrays.hash_tuples(
        padded[shingle_starts + shift] for shift in range(shingle_size)
    )
    offsets = arrays.lengths_to_offsets(shingle_counts)
    is_first_occurrence = ~pd.Index(
        arrays.chain_hash(arrays.segment_ids(offsets), hashes)
    ).duplicated()
    return hashes[is_first_occurrence], arrays.masked_offsets(
        is_first_occurrence, offsets
    )


def _group_texts(
    docs: DataFrame, likeness: SimilarityConfig, block_elements: int
) -> DataFrame:
    """Cluster distinct texts, returning `digest`, smallest `doc_id`, `n_shingles` and `group`."""
    nodes = _sketch_texts(docs, likeness.shingle_words)
    pairs = materialize(
        _estimate_pair_similarity(_lsh_candidate_pairs(nodes, likeness), nodes)
    )
    node_shingles = materialize(
        _candidate_shingle_sets(docs, nodes, pairs, likeness.shingle_words)
    )

    margin = _ESTIMATE_MARGIN * hyperminhash.standard_error(likeness.similarity)
    candidates = pairs.where(F.col("estimate") >= likeness.similarity - margin)
    best_pairs = candidates.groupBy("node").agg(
        F.max_by("pivot", "estimate").alias("pivot")
    )
    groups = materialize(
        connected_components(
            _verify_pairs(best_pairs, node_shingles, likeness.similarity)
        )
    )

    pivots = candidates.select("pivot", F.col("pivot").alias("node")).distinct()
    candidate_pools = _pool_candidates(
        pairs.select("pivot", "node").union(pivots), groups
    )
    cross_group_links = find_cross_group_links(
        candidate_pools, node_shingles, likeness.similarity, block_elements
    )
    merged_groups = connected_components(cross_group_links).select(
        F.col("node").alias("group"), "component"
    )
    return materialize(
        _with_groups(nodes, groups)
        .join(merged_groups, "group", "left")
        .select(
            "digest",
            "doc_id",
            "n_shingles",
            F.coalesce("component", "group").alias("group"),
        )
    )


def _sketch_texts(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return one row per distinct text with a `node` ID, shingle count and sketch `registers`."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, shingle_size)
        registers = hyperminhash.sketch(hashes, offsets).ravel()
        register_offsets = np.arange(len(offsets)) * hyperminhash.BUCKETS
        return arrays.as_struct(
            n_shingles=np.diff(offsets),
            registers=arrays.as_binary(registers, register_offsets),
        )

    sketch_col = map_blocks(
        "text", compute_sketches, "n_shingles long, registers binary"
    ).alias("sketch")
    doc_sketches = docs.select("doc_id", text_digest().alias("digest"), sketch_col)
    by_text = doc_sketches.groupBy("digest", "sketch.n_shingles", "sketch.registers")
    return materialize_with_row_ids(
        by_text.agg(F.min("doc_id").alias("doc_id")), "node"
    )


def _unpack_registers(registers: pa.Array) -> np.ndarray:
    return arrays.from_binary(registers, hyperminhash.REGISTER_DTYPE)[0].reshape(
        -1, hyperminhash.BUCKETS
    )


def _lsh_candidate_pairs(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each `node` with the `pivot` (smallest node) of its buckets, excluding self-pairs."""
    band_width = hyperminhash.band_width(likeness.similarity, likeness.miss_rate)

    def compute_band_keys(registers: pa.Array) -> pa.Array:
        return arrays.rows_as_lists(
            hyperminhash.band_keys(_unpack_registers(registers), band_width)
        )

    bucket = F.explode(map_blocks("registers", compute_band_keys, "array<long>")).alias(
        "bucket"
    )
    members = nodes.where(F.col("n_shingles") > 0).select("node", bucket)
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    pairs = join_aggregate(members, buckets.where(F.col("n") > 1).drop("n"), "bucket")
    return (
        pairs.where(F.col("node") != F.col("pivot")).select("pivot", "node").distinct()
    )


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, value: Column) -> DataFrame:
    """Join `value` onto both sides of each pair as `of_pivot` and `of_node`."""
    for side in ("pivot", "node"):
        pairs = pairs.join(
            nodes.select(F.col("node").alias(side), value.alias(f"of_{side}")), side
        )
    return pairs


def _estimate_pair_similarity(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    @F.arrow_udf("double")
    def estimate_similarity(*sides: pa.Array) -> pa.Array:
        sketches = [_unpack_registers(side.field("registers")) for side in sides]
        sizes = [side.field("n_shingles").to_numpy() for side in sides]
        return pa.array(hyperminhash.estimate_jaccard(*sketches, *sizes))

    pair_sketches = _join_pair_values(pairs, nodes, F.struct("registers", "n_shingles"))
    return pair_sketches.select(
        "pivot", "node", estimate_similarity("of_pivot", "of_node").alias("estimate")
    )


def _candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, pairs: DataFrame, shingle_size: int
) -> DataFrame:
    """Recompute the shingle set (`elements`) from the text of each `node` in a candidate pair."""
    candidate_nodes = pairs.select(
        F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()
    candidate_docs = materialize(
        nodes.join(candidate_nodes, "node").select("node", "doc_id", "digest")
    )
    join_keys = {"doc_id": F.col("doc_id"), "digest": text_digest()}
    texts = join_to_docs(
        docs.select("doc_id", "text"), candidate_docs, join_keys, "inner"
    )

    def compute_shingles(block: pa.Array) -> pa.Array:
        return arrays.as_lists(*shingle_sets(block, shingle_size))

    elements = map_blocks("text", compute_shingles, "array<long>").alias("elements")
    return texts.select("node", "text").distinct().select("node", elements)


def _verify_pairs(
    pairs: DataFrame, node_shingles: DataFrame, threshold: float
) -> DataFrame:
    intersection_size = F.size(F.array_intersect("of_pivot", "of_node")).cast("long")
    total_size = F.size("of_pivot").cast("long") + F.size("of_node")
    pair_shingles = _join_pair_values(pairs, node_shingles, F.col("elements"))
    verified_pairs = pair_shingles.where(
        meets_jaccard_threshold(intersection_size, total_size, threshold)
    )
    return verified_pairs.select("pivot", "node").toDF("a", "b")


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each `node`'s `group` and group `size`. Unlinked nodes form singleton groups."""
    group_cols = {
        "group": F.coalesce("component", "node"),
        "size": F.coalesce("size", F.lit(1)),
    }
    return df.join(groups, "node", "left").withColumns(group_cols).drop("component")


def _pool_candidates(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each pivot's nodes to a candidate pool (`crowd`) keyed by their largest group.

    This merges the many buckets of a duplicate cluster into one pool that is resolved only once.
    """
    members = materialize(_with_groups(pairs, groups))
    largest_group = F.max_by("group", F.struct("size", "group")).alias("crowd")
    pooled = join_aggregate(
        members, members.groupBy("pivot").agg(largest_group), "pivot"
    )
    return pooled.select("crowd", "node", "group").distinct()
