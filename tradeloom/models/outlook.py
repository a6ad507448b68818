"""Forecast next year's export values and the exit risk of export relationships.

Both models are trained across all series at once, using only backward-looking features, and are
applied to a `base_year` whose outcome is held out from training.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.classifications import SERIES_YEARS
from tradeloom.functions.series import year_window
from tradeloom.models.learners import fit_logistic_regression, fit_linear_regression
from tradeloom.operators.totals import filings
from tradeloom.schemas import CODE, EXPORTS, FILING_KEYS, LINK_KEYS
from tradeloom.sources.scratch import materialize

BASE_YEAR = SERIES_YEARS[-2]

# Rolling window sizes for the features, measured in the reporter's most recent filings.
_WINDOW_SIZES = (2, 4, 12)
_PRESENCE_FEATURES = [f"presence_{size}" for size in _WINDOW_SIZES]
_LEVEL_FEATURES = [f"level_{size}" for size in _WINDOW_SIZES]


def export_forecast(yrc: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Forecast each country's exports per heading in the year after `base_year`.

    The model regresses log exports on the series' recent levels, its trade frequency and their
    interaction terms, which let it discount a series that is likely to lapse.
    """
    keys = ("reporter_iso", CODE)
    interactions = {
        f"{presence}_{level}": F.col(presence) * F.col(level)
        for presence, level in zip(_PRESENCE_FEATURES, _LEVEL_FEATURES)
    }
    examples = _build_examples(yrc, keys, base_year).withColumns(interactions)
    train_df = examples.where(F.col("year") < base_year).withColumn(
        "label", F.log1p("next_usd")
    )
    predicted = fit_linear_regression(
        train_df,
        ["level", *_LEVEL_FEATURES, *_PRESENCE_FEATURES, *interactions],
        F.col("level"),
    )
    return examples.where(F.col("year") == base_year).select(
        *keys,
        F.col(EXPORTS).alias("previous_usd"),
        F.col("next_usd").alias("actual_usd"),
        F.expm1(F.greatest(predicted, F.lit(0))).alias("forecast_usd"),
    )


def export_exit_risk(yrpc: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Predict the probability that each export relationship in `base_year` lapses the next year."""
    examples = _build_examples(yrpc, LINK_KEYS, base_year).withColumn(
        "label", F.col("next_usd") == 0
    )
    train_df = examples.where(F.col("year") < base_year)
    probability = fit_logistic_regression(
        train_df, ["level", _LEVEL_FEATURES[-1], *_PRESENCE_FEATURES]
    )
    return examples.where(F.col("year") == base_year).select(
        *LINK_KEYS,
        EXPORTS,
        F.col("label").alias("lapsed"),
        probability.alias("exit_probability"),
    )


def _build_examples(facts: DataFrame, keys: Sequence[str], base_year: int) -> DataFrame:
    """Build rolling features and the `next_usd` target for exports with a known next-year outcome.

    Windows are measured in filings, so a year the reporter skipped doesn't count against a series.
    """
    reporter_window = year_window(["reporter_iso"])
    numbered_filings = filings(facts).withColumns(
        {
            "filing": F.row_number().over(reporter_window),
            "has_sequel": F.lead("year").over(reporter_window) == F.col("year") + 1,
        }
    )
    series_window = Window.partitionBy(*keys).orderBy("filing")
    columns = {
        "next_usd": F.coalesce(
            F.max(EXPORTS).over(series_window.rangeBetween(1, 1)), F.lit(0)
        )
    }
    for size, presence, level in zip(
        _WINDOW_SIZES, _PRESENCE_FEATURES, _LEVEL_FEATURES
    ):
        rolling_window = series_window.rangeBetween(1 - size, 0)
        columns[presence] = F.count("*").over(rolling_window) / F.least(
            "filing", F.lit(size)
        )
        columns[level] = F.avg("level").over(rolling_window)
    return materialize(
        facts.where(F.col(EXPORTS) > 0)
        .join(numbered_filings, list(FILING_KEYS))
        .withColumn("level", F.log1p(EXPORTS))
        .withColumns(columns)
        .where(F.col("has_sequel") & (F.col("year") <= base_year))
        .select("year", *keys, EXPORTS, "level", *columns)
    )
