"""Connected components, by contracting the graph until no link is left.

In each pass the links are dealt into buckets of bounded size, every bucket finds its own
components, and every node merges into the leader with the lowest random priority among its buckets.
The priorities make even a long chain shrink by a constant factor, so the number of passes is
logarithmic. Buckets follow the link rather than its ends, so a hub is spread over all of them.
"""

import math
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.networks.pieces import MAX_TASK_LINKS, component_roots, index_nodes
from tradeloom.sources.scratch import materialize


def connected_components(
    links: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Each `node` of the links `(a, b)`, with its `component`'s smallest node and its `size`.

    Nodes are text or integers, and never null. A link from a node to itself makes it appear
    without connecting it.
    """
    merges = []
    ordered_ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    min_buckets = links.sparkSession.sparkContext.defaultParallelism
    for seed in count():
        links = materialize(links.select(*ordered_ends).distinct())
        buckets = max(min_buckets, math.ceil(links.count() / max_task_links))
        merge, links = _contract_graph(links, buckets, seed)
        merges.append(merge)
        if buckets == 1:
            break
        min_buckets = 1

    members = merges.pop()
    for merge in reversed(merges):
        onward = members.toDF("leader", "final")
        followed = merge.join(onward, "leader", "left")
        members = followed.select("node", F.coalesce("final", "leader").alias("leader"))
    members = materialize(members)
    names = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    # Stored, the names no longer tie the join to their partitions, so a giant component is split.
    return members.join(materialize(names), "leader").drop("leader")


def _contract_graph(
    links: DataFrame, buckets: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """One pass: the `leader` of each `node`, and the links that remain between leaders."""
    priorities = {f"{end}_priority": F.xxhash64(F.lit(seed), end) for end in "ab"}
    bucket = F.pmod(F.xxhash64(F.lit(seed), "a", "b"), F.lit(buckets))
    kind = links.schema["a"].dataType.simpleString()
    stars = materialize(
        links.withColumns({**priorities, "bucket": bucket})
        .groupBy("bucket")
        .applyInPandas(
            _link_to_local_roots, f"node {kind}, centre {kind}, priority long"
        )
    )
    leader = F.min_by("centre", F.struct("priority", "centre")).alias("leader")
    merge = materialize(stars.groupBy("node").agg(leader))
    remaining = (
        stars.join(merge.toDF("node", "a"), "node")
        .join(merge.toDF("centre", "b"), "centre")
        .where(F.col("a") != F.col("b"))
    )
    return merge, remaining.select("a", "b")


def _link_to_local_roots(links: pd.DataFrame) -> pd.DataFrame:
    """Tie every node to the member of its component, within this bucket, with lowest priority."""
    nodes, left, right = index_nodes(links, ("a", "b"))
    nodes["priority"] = 0
    nodes.loc[left, "priority"] = links["a_priority"].to_numpy()
    nodes.loc[right, "priority"] = links["b_priority"].to_numpy()
    nodes["root"] = component_roots(len(nodes), left, right)
    centres = nodes.sort_values("priority").groupby("root").transform("first")
    return centres.rename(columns={"node": "centre"}).assign(node=nodes["node"])
