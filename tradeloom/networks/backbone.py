"""Compute the maximum spanning forest of each year's product space.

By the cycle property, the weakest edge on a cycle in any subgraph is not in the full graph's
maximum spanning forest. This allows partial aggregation: each task reduces its own edges, and only
the partial forests, which have fewer edges than there are headings, are shuffled and reduced again.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tradeloom.networks.pieces import MAX_TASK_LINKS, component_roots, index_nodes

_ENDPOINT_COLUMNS = ("code_a", "code_b")


def spanning_backbone(
    proximity: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Return the edges of each year's maximum spanning forest, breaking ties by smallest code."""

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, pending_count = [], 0
        for batch in batches:
            buffer.append(batch)
            pending_count += len(batch)
            if pending_count >= max_task_links:
                buffer = [_maximum_spanning_forest(pd.concat(buffer))]
                pending_count = 0
        if buffer:
            yield _maximum_spanning_forest(pd.concat(buffer))

    links = proximity.select("year", *_ENDPOINT_COLUMNS, "proximity")
    partial_forests = links.mapInPandas(reduce_partition, links.schema)
    return partial_forests.repartition("year").mapInPandas(
        reduce_partition, links.schema
    )


def _maximum_spanning_forest(links: pd.DataFrame) -> pd.DataFrame:
    """Run Boruvka's algorithm, adding each component's heaviest outgoing edge until none remain."""
    links = links.sort_values(
        ["proximity", *_ENDPOINT_COLUMNS], ascending=[False, True, True]
    )
    nodes, left, right = index_nodes(links, _ENDPOINT_COLUMNS, ["year"])
    edge_idx = np.arange(len(links))
    in_forest = np.zeros(len(links), dtype=bool)
    while len(edge_idx):
        # Edges are sorted by descending weight, so a component's first incident edge is its best.
        best_idx = np.unique(np.column_stack([left, right]), return_index=True)[1] // 2
        in_forest[edge_idx[best_idx]] = True
        roots = component_roots(len(nodes), left[best_idx], right[best_idx])
        is_outgoing = roots[left] != roots[right]
        left = roots[left][is_outgoing]
        right = roots[right][is_outgoing]
        edge_idx = edge_idx[is_outgoing]
    return links[in_forest]
