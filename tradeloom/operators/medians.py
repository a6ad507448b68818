"""Compute exact medians of groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.sources.scratch import materialize


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact `median` of each group's non-null values. Keys must not be null.

    Approximate percentiles first give bounds guaranteed to contain the median. Clamping to these
    bounds preserves the median and leaves only an O(1 / `accuracy`) fraction of the distinct values.
    """
    values_df = df.select(*keys, value.alias("value")).dropna(subset="value")
    quantiles = [0.5 - 3 / accuracy, 0.5 + 3 / accuracy]
    # Skip clamping for small groups, where both quantiles may fall between the two middle values.
    bounds = F.when(
        F.count("*") > accuracy, F.percentile_approx("value", quantiles, accuracy)
    )
    bounds_df = materialize(values_df.groupBy(*keys).agg(bounds.alias("bracket")))
    clamped = F.least(F.greatest("value", F.col("bracket")[0]), F.col("bracket")[1])
    counts_df = (
        values_df.join(bounds_df, list(keys))
        .groupBy(*keys, clamped.alias("value"))
        .count()
    )
    return counts_df.groupBy(*keys).agg(
        F.percentile("value", 0.5, F.col("count")).alias("median")
    )
