"""PageRank of suppliers in each heading's yearly trade network."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.codes import is_product
from tradeloom.networks.pieces import (
    MAX_TASK_LINKS,
    map_group_batches,
    index_nodes,
    split_by_size,
)
from tradeloom.schemas import CODE, EXPORTS
from tradeloom.sources.scratch import materialize

_NETWORK_KEYS = ["year", CODE]
_NODE_KEYS = [*_NETWORK_KEYS, "country_iso"]
_SCORES_SCHEMA = f"year int, {CODE} string, country_iso string, score double"


def supplier_rank(
    yrpc: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Compute each country's PageRank centrality as a direct or indirect supplier.

    Score flows from buyers to sellers in proportion to exports; dangling nodes (countries that buy
    nothing) distribute their score uniformly. Scores sum to 1 per network. Networks with up to
    `max_task_links` edges are processed in memory after one shuffle. Larger ones use iterative
    joins, with the same result.
    """
    exports = yrpc.where(
        (F.col(EXPORTS) > 0)
        & (F.col("partner_iso") != F.col("reporter_iso"))
        & is_product(CODE)
    )
    edges = exports.select(
        *_NETWORK_KEYS,
        F.col("partner_iso").alias("buyer"),
        F.col("reporter_iso").alias("seller"),
        F.col(EXPORTS).cast("double").alias("weight"),
    )
    small, large = split_by_size(edges, _NETWORK_KEYS, max_task_links)
    rank_batch = partial(_rank_in_memory, iterations=iterations, damping=damping)
    scores = map_group_batches(small, _NETWORK_KEYS, rank_batch, _SCORES_SCHEMA)
    if large is None:
        return scores
    return scores.unionByName(_rank_by_joins(large, iterations, damping))


def _rank_in_memory(
    edges: pd.DataFrame, iterations: int, damping: float
) -> pd.DataFrame:
    nodes, buyer_idx, seller_idx = index_nodes(
        edges, ("buyer", "seller"), _NETWORK_KEYS
    )
    network_idx = nodes.groupby(_NETWORK_KEYS, sort=False).ngroup().to_numpy()
    network_size = np.bincount(network_idx)[network_idx]
    weight = edges["weight"].to_numpy()
    transition_weight = damping * weight / np.bincount(buyer_idx, weight)[buyer_idx]

    score = 1 / network_size
    for _ in range(iterations):
        inflow = np.bincount(
            seller_idx, score[buyer_idx] * transition_weight, minlength=len(nodes)
        )
        # Redistribute the teleport and dangling-node mass uniformly.
        score = (
            inflow + (1 - np.bincount(network_idx, inflow)[network_idx]) / network_size
        )
    return nodes.rename(columns={"node": "country_iso"}).assign(score=score)


def _rank_by_joins(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    endpoints = F.explode(F.array("buyer", "seller")).alias("country_iso")
    nodes = materialize(
        edges.select(*_NETWORK_KEYS, endpoints, F.lit(0.0).alias("received")).distinct()
    )
    edges = edges.withColumnRenamed("buyer", "country_iso")
    buyer_totals = materialize(
        edges.groupBy(*_NODE_KEYS).agg(F.sum("weight").alias("purchases"))
    )
    transition_weight = damping * F.col("weight") / F.col("purchases")
    transitions = materialize(
        edges.join(buyer_totals, _NODE_KEYS).select(
            *_NODE_KEYS, "seller", transition_weight.alias("passed_on")
        )
    )

    def redistribute_residual(inflows: DataFrame) -> DataFrame:
        residual_per_node = ((1 - F.sum("received")) / F.count("*")).alias("even")
        joined = inflows.join(
            inflows.groupBy(*_NETWORK_KEYS).agg(residual_per_node), _NETWORK_KEYS
        )
        return joined.select(
            *_NODE_KEYS, (F.col("received") + F.col("even")).alias("score")
        )

    scores = redistribute_residual(nodes)
    for _ in range(iterations):
        contributions = transitions.join(scores, _NODE_KEYS).select(
            *_NETWORK_KEYS,
            F.col("seller").alias("country_iso"),
            (F.col("score") * F.col("passed_on")).alias("received"),
        )
        inflows = (
            contributions.unionByName(nodes)
            .groupBy(*_NODE_KEYS)
            .agg(F.sum("received").alias("received"))
        )
        scores = redistribute_residual(materialize(inflows))
    return scores
