"""Lightweight profiling of the raw detail rows.

Each task computes a small, mergeable partial aggregate per group, so these profiles need a single
scan and minimal shuffling regardless of input size or skew.
"""

from collections.abc import Collection
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import HS92, SERIES_YEARS, SOURCES
from tradeloom.functions.values import known
from tradeloom.operators.extraction import extract
from tradeloom.schemas import FILING_KEYS, FLOW_LINK_KEYS, VALUE
from tradeloom.sources.scratch import materialize

# Sketches of 2**14 entries have a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def distinct_links(detail: DataFrame) -> DataFrame:
    """Estimate distinct link counts per source and year; a null year marks the all-years rollup."""
    sketch = F.hll_sketch_agg(F.xxhash64(*FLOW_LINK_KEYS), SKETCH_BITS)
    yearly_sketches = detail.groupBy("source", "year").agg(
        F.count("*").alias("row_count"), sketch.alias("links")
    )
    return yearly_sketches.groupingSets(
        [("source", "year"), ("source",)], "source", "year"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("links")).alias("link_estimate"),
    )


def value_quantiles(detail: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the non-missing trade values per source, flow and year."""
    quantiles = F.percentile_approx(VALUE, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        detail.where(known(VALUE).isNotNull())
        .groupBy("source", "trade_flow", "year")
        .agg(
            F.count("*").alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def heavy_corridors(
    hs92: DataFrame, min_share: float = 0.002, years: Collection[int] = SERIES_YEARS
) -> DataFrame:
    """Return reporter-partner pairs that account for at least `min_share` of a year's exports.

    Uses exact sums, since each task's partial sums per pair are no larger than a sketch would be.
    """
    is_export = (F.col("trade_flow") == "export") & (known(VALUE) > 0)
    by_corridor = (
        extract(hs92, HS92.name, years)
        .where(is_export)
        .groupBy(*FILING_KEYS, "partner_iso")
    )
    corridors = materialize(by_corridor.agg(F.sum(VALUE).alias("estimate_usd")))
    yearly_totals = corridors.groupBy("year").agg(
        F.sum("estimate_usd").alias("year_total_usd")
    )
    share = F.col("estimate_usd") / F.col("year_total_usd")
    return corridors.join(yearly_totals, "year").where(share >= min_share)


def source_overlap(heading_rows: DataFrame) -> DataFrame:
    """Estimate the union and intersection cell counts for each pair of sources per year."""
    sketch = F.theta_sketch_agg(F.xxhash64(*FLOW_LINK_KEYS), SKETCH_BITS)
    per_source = heading_rows.groupBy("year", "source").agg(sketch.alias("cells"))
    per_year = (
        per_source.groupBy("year").pivot("source", list(SOURCES)).agg(F.first("cells"))
    )

    def estimate_overlap(source_a: str, source_b: str) -> Column:
        union_size = F.theta_sketch_estimate(
            F.theta_union(source_a, source_b, SKETCH_BITS)
        )
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(source_a, source_b)
        )
        return F.struct(
            F.lit(source_a).alias("source_a"),
            F.lit(source_b).alias("source_b"),
            union_size.alias("union_estimate"),
            F.least(intersection_size, union_size).alias("shared_estimate"),
        )

    overlaps = F.array(
        *[estimate_overlap(*pair) for pair in combinations(sorted(SOURCES), 2)]
    )
    return per_year.select("year", F.inline(overlaps)).dropna(subset="union_estimate")
