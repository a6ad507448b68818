"""Gap interpolation and outlier detection for yearly time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.series import year_window
from tradeloom.functions.values import total_or_zero
from tradeloom.operators.totals import filings
from tradeloom.schemas import (
    CODE,
    FILING_KEYS,
    FLOW_CELL_KEYS,
    FLOW_LINK_KEYS,
    MEASURES,
    VALUE,
)

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745
# A series with a MAD below this threshold is treated as constant and cannot be scored.
_MIN_SPREAD = 1e-6


def fill_series_gaps(yrc: DataFrame) -> DataFrame:
    """Add linearly interpolated rows, flagged `interpolated`, for gaps between reported years.

    A heading present at only one end of a gap is treated as 0 at the other.
    """
    year = F.col("year")
    start = F.col("start")
    end = F.col("end")
    next_reported_year = F.lead("year").over(year_window(["reporter_iso"]))
    gap_bounds_df = (
        filings(yrc)
        .withColumns({"start": year, "end": next_reported_year})
        .where(end - start > 1)
        .withColumn("year", F.explode(F.array(start, end)))
    )
    boundary_values_df = (
        yrc.join(gap_bounds_df, list(FILING_KEYS))
        .groupBy("reporter_iso", CODE, start, end)
        .agg(
            *[
                total_or_zero(name, year == start).alias(f"{name}_start")
                for name in MEASURES
            ],
            *[
                total_or_zero(name, year == end).alias(f"{name}_end")
                for name in MEASURES
            ],
        )
    )

    def interpolate(measure: str) -> Column:
        start_value = F.col(f"{measure}_start")
        end_value = F.col(f"{measure}_end")
        return (
            (start_value * (end - year) + end_value * (year - start)) / (end - start)
        ).alias(measure)

    gap_years_df = boundary_values_df.withColumn(
        "year", F.explode(F.sequence(start + 1, end - 1))
    )
    interpolated_df = gap_years_df.select(
        *FILING_KEYS, CODE, *map(interpolate, MEASURES)
    )
    reported_df = yrc.select(*FILING_KEYS, CODE, *MEASURES).withColumn(
        "interpolated", F.lit(False)
    )
    return reported_df.unionByName(
        interpolated_df.withColumn("interpolated", F.lit(True))
    )


def series_outliers(
    consolidated_df: DataFrame, max_score: float = 3.5, min_years: int = 8
) -> DataFrame:
    """Return positive values whose log has a robust z-score beyond `max_score` in its series."""
    series_window = Window.partitionBy(*FLOW_LINK_KEYS)
    deviation = F.ln(VALUE) - F.col("level")
    mad = F.col("spread")
    return (
        consolidated_df.where(F.col(VALUE) > 0)
        .withColumn("years", F.count("*").over(series_window))
        .where(F.col("years") >= min_years)
        .withColumn("level", F.median(F.ln(VALUE)).over(series_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(series_window))
        .withColumn(
            "score", F.when(mad >= _MIN_SPREAD, _MAD_PER_SIGMA * deviation / mad)
        )
        .where(F.abs("score") > max_score)
        .select(*FLOW_CELL_KEYS, VALUE, F.exp("level").alias("typical_usd"), "score")
    )
