"""Helpers for processing a DataFrame with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.sources.scratch import materialize

# Maximum number of edges a task holds in memory (a few hundred megabytes in pandas).
MAX_TASK_LINKS = 1_000_000


def split_by_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Separate groups with at most `max_rows` rows from larger groups (None if there are none)."""
    df = materialize(df)
    oversized_keys = df.groupBy(*keys).count().where(F.col("count") > max_rows)
    if oversized_keys.isEmpty():
        return df, None
    small, large = (
        df.join(oversized_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return small, materialize(large)


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Like `applyInPandas`, but call `func` on batches of complete groups. Keys must not be null.

    With millions of tiny groups, the overhead of one Python call per group would dominate.
    """
    keys = list(keys)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            in_last_group = (batch[keys] == batch[keys].iloc[-1]).all(axis="columns")
            if not in_last_group.all():
                yield func(
                    pd.concat([*buffer, batch[~in_last_group]], ignore_index=True)
                )
                buffer = []
            buffer.append(batch[in_last_group])
        if buffer:
            yield func(pd.concat(buffer, ignore_index=True))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(process_partition, schema)
    )


def index_nodes(
    links: pd.DataFrame, endpoint_cols: tuple[str, str], group_keys: Sequence[str] = ()
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the distinct nodes per `group_keys` and the node indices of each edge's endpoints."""
    endpoints = pd.concat(
        [links[list(group_keys)].assign(node=links[col]) for col in endpoint_cols]
    )
    node_idx = endpoints.groupby([*group_keys, "node"], sort=False).ngroup().to_numpy()
    first_occurrence = np.unique(node_idx, return_index=True)[1]
    return endpoints.iloc[first_occurrence].reset_index(drop=True), *np.split(
        node_idx, 2
    )


def component_roots(node_count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(node_count)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
