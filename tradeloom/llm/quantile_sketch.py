"""Mergeable quantile sketches of non-negative values, stored as DataFrames (based on DDSketch).

A sketch counts values in logarithmically spaced buckets. Sketches merge by summing their counts,
so the result is independent of partitioning and task retries, and a group of any size reduces to
at most a few thousand rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quantiles are never underestimated, and are overestimated by at most this fraction.
RELATIVE_ERROR = 0.005
# Values at or below this are clamped to the lowest bucket.
_MIN_MAGNITUDE = 1e-9
_LOG_GROWTH = math.log1p(RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group as rows of `keys`, `bucket` and `count`, skipping null and NaN."""
    bucket = F.floor(
        F.log(F.greatest(value_col, F.lit(_MIN_MAGNITUDE))) / _LOG_GROWTH
    ).alias("bucket")
    return df.dropna(subset=value_col).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys`, for example across sources or days."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and approximate quantiles.

    `probabilities` maps each output column name to the quantile to compute.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(group_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(group_window)
    upper_edge = F.exp((F.col("bucket") + 1) * _LOG_GROWTH)
    quantile_cols = [
        F.min(F.when(F.col("reached") >= probability, upper_edge)).alias(name)
        for name, probability in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cumulative_fraction)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
