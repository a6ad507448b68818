"""Compute pairwise item overlap per year as a blocked sparse matrix product.

A self-join would shuffle one row per item pair and feature, and would be skewed by popular
features. Instead, items are hash-partitioned into blocks, and each task compares two blocks in
memory and emits only final results: one row per overlapping pair.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.networks.pieces import MAX_TASK_LINKS
from tradeloom.sources.scratch import materialize

BLOCK_ITEMS = 512

_PAIRS_SCHEMA = "year int, item_a string, item_b string, shared long, shared_weight double, larger_size long"


def compute_overlaps(
    entries: DataFrame,
    item: str,
    feature: str,
    weight: str | None = None,
    block_size: int = BLOCK_ITEMS,
) -> DataFrame:
    """Compute the feature overlap between items, given one row per year, item and feature.

    Returns one row per pair with a feature in common, with `item_a` < `item_b`. `shared` is the
    number of common features, `shared_weight` is the sum of the smaller weight over those features,
    and `larger_size` is the larger of the two items' feature counts.
    """
    weight_expr = (F.col(weight) if weight else F.lit(1)).cast("double")
    entries = materialize(
        entries.select("year", item, feature, weight_expr).toDF(
            "year", "item", "feature", "weight"
        )
    )
    num_items = F.approx_count_distinct("item")
    num_blocks = F.ceil(
        F.greatest(num_items / block_size, 2 * F.count("*") / MAX_TASK_LINKS)
    )
    year_stats = materialize(
        entries.groupBy("year").agg(
            num_blocks.alias("blocks"), num_items.alias("items")
        )
    )
    # Tiles emit far more rows than they read, so size partitions by pair count, not input size.
    (num_pairs,) = year_stats.agg(F.sum(F.col("items") ** 2 / 2)).first()
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil((num_pairs or 0) / block_size**2))
    return (
        entries.join(year_stats, "year")
        .withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "items", "other")
        .repartition(num_partitions, "year", "low", "high")
        .groupBy("year", "low", "high")
        .applyInPandas(_compare_blocks, _PAIRS_SCHEMA)
    )


def _compare_blocks(key: tuple[int, int, int], tile: pd.DataFrame) -> pd.DataFrame:
    year, low, high = key
    item_idx, items = pd.factorize(tile["item"].to_numpy(), sort=True)
    block = tile["block"].to_numpy()
    weight = tile["weight"].to_numpy()

    shared_count = np.zeros((len(items), len(items)), dtype=np.int64)
    shared_weight = np.zeros(shared_count.shape)
    for row_idx in tile.groupby("feature").indices.values():
        left = row_idx[block[row_idx] == low]
        right = row_idx[block[row_idx] == high]
        cells = np.ix_(item_idx[left], item_idx[right])
        shared_count[cells] += 1
        shared_weight[cells] += np.minimum.outer(weight[left], weight[right])

    # When comparing a block with itself, use the upper triangle to drop duplicates and self-pairs.
    i, j = np.nonzero(np.triu(shared_count, 1) if low == high else shared_count)
    feature_counts = np.bincount(item_idx)
    return pd.DataFrame(
        {
            "year": year,
            "item_a": items[np.minimum(i, j)],
            "item_b": items[np.maximum(i, j)],
            "shared": shared_count[i, j],
            "shared_weight": shared_weight[i, j],
            "larger_size": np.maximum(feature_counts[i], feature_counts[j]),
        }
    )
