"""Rank the headings in which a country is most likely to gain a revealed comparative advantage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.classifications import SERIES_YEARS
from tradeloom.models.learners import fit_logistic_regression
from tradeloom.schemas import CODE, FILING_KEYS
from tradeloom.sources.scratch import materialize

HORIZON = 5
BASE_YEAR = SERIES_YEARS[-1] - HORIZON

# Full and recent lookback windows, in years, for features based on a country's own exports.
_MEMORY, _RECENT = 15, 5
_FEATURES = (
    "closeness",
    "recent_closeness",
    "recent_presence",
    "past_advantage",
    "ubiquity",
)


def export_opportunities(
    advantage: DataFrame,
    base_year: int = BASE_YEAR,
    horizon: int = HORIZON,
    count: int = 10,
) -> DataFrame:
    """Return each country's top `count` candidate headings in `base_year`.

    Candidates are the headings traded that year in which the country has no advantage. `gained`
    flags whether it gained one within `horizon` years, and `score` is the predicted probability,
    trained on every earlier year whose outcome is known by `base_year`. Previously exported
    headings are scored from the country's export history. All others are scored by ubiquity alone
    (the share of countries with an advantage), which avoids a cross join of countries and headings.
    """
    history = materialize(_build_history_features(advantage, base_year, horizon))
    reporters, headings = _get_countries_and_headings(history)
    history = history.join(reporters, list(FILING_KEYS), "left_semi").join(
        headings, ["year", CODE]
    )

    is_train_year = F.col("year") < base_year
    is_base_year = F.col("year") == base_year
    exported_candidates = history.where(F.col("exported") & ~F.col("advantaged"))
    probability = fit_logistic_regression(
        materialize(
            exported_candidates.where(is_train_year).withColumnRenamed(
                "gained", "label"
            )
        ),
        _FEATURES,
    )
    exported_scores = exported_candidates.where(is_base_year).select(
        *FILING_KEYS, CODE, probability.alias("score")
    )

    entry_rate = _entry_rate(*(df.where(is_train_year) for df in (history, headings)))
    # The top `count` unexported headings are within the first `heading_count + count` positions.
    positions = F.explode(F.sequence(F.lit(1), F.col("heading_count") + count)).alias(
        "position"
    )
    unexported_scores = (
        reporters.where(is_base_year)
        .select(*FILING_KEYS, positions)
        .join(headings, ["year", "position"])
        .join(history.where("exported"), [*FILING_KEYS, CODE], "left_anti")
        .select(*FILING_KEYS, CODE, (entry_rate * F.col("ubiquity")).alias("score"))
    )

    rank = F.row_number().over(
        Window.partitionBy("reporter_iso").orderBy(F.desc("score"), CODE)
    )
    return (
        exported_scores.unionByName(unexported_scores)
        .withColumn("rank", rank)
        .where(F.col("rank") <= count)
        .join(
            history.select(*FILING_KEYS, CODE, "gained"), [*FILING_KEYS, CODE], "left"
        )
        .fillna({"gained": False})
        .select("reporter_iso", "rank", CODE, "score", "gained")
    )


def _build_history_features(
    advantage: DataFrame, base_year: int, horizon: int
) -> DataFrame:
    """Build export history features and the `gained` label per base year, country and heading."""
    age = F.col("age")
    has_advantage = F.col("advantaged")
    closeness = F.col("rca") / (1 + F.col("rca"))

    def trailing_mean(value: Column, years: int) -> Column:
        return F.sum(F.when(age.between(0, years - 1), value).otherwise(0)) / years

    as_of_year = F.col("year") + age
    # Each row contributes to many base years, so repartition by series before exploding.
    return (
        advantage.repartition("reporter_iso", CODE)
        .withColumn("age", F.explode(F.sequence(F.lit(-horizon), F.lit(_MEMORY - 1))))
        .where((as_of_year <= base_year - horizon) | (as_of_year == base_year))
        .groupBy(as_of_year.alias("year"), "reporter_iso", CODE)
        .agg(
            F.bool_or(age == 0).alias("present"),
            F.bool_or(age >= 0).alias("exported"),
            F.bool_or((age == 0) & has_advantage).alias("advantaged"),
            F.bool_or((age < 0) & has_advantage).alias("gained"),
            trailing_mean(closeness, 1).alias("closeness"),
            trailing_mean(closeness, _RECENT).alias("recent_closeness"),
            trailing_mean(F.lit(1), _RECENT).alias("recent_presence"),
            trailing_mean(has_advantage.cast("int"), _MEMORY).alias("past_advantage"),
        )
    )


def _get_countries_and_headings(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each base year's reporting countries and its headings ranked by descending ubiquity."""
    reporters = (
        history.groupBy(*FILING_KEYS)
        .agg(
            F.bool_or("present").alias("present"),
            F.count_if("exported").alias("heading_count"),
        )
        .where("present")
        .drop("present")
    )
    ubiquity_window = Window.partitionBy("year").orderBy(F.desc("strong"), CODE)
    headings = (
        history.where("present")
        .groupBy("year", CODE)
        .agg(F.count_if("advantaged").alias("strong"))
        .join(
            reporters.groupBy("year").agg(F.count("*").alias("reporter_count")), "year"
        )
        .withColumn("ubiquity", F.col("strong") / F.col("reporter_count"))
        .withColumn("position", F.row_number().over(ubiquity_window))
    )
    return reporters, materialize(headings)


def _entry_rate(history: DataFrame, headings: DataFrame) -> float:
    """Estimate the advantages gained in previously unexported headings per unit of ubiquity."""
    exported_ubiquity_expr = F.sum(F.when(F.col("exported"), F.col("ubiquity")))
    gain_count, exported_ubiquity = history.agg(
        F.count_if(F.col("gained") & ~F.col("exported")), exported_ubiquity_expr
    ).first()
    # A heading's ubiquity summed over all countries equals the number with an advantage in it.
    (total_ubiquity,) = headings.agg(F.sum("strong")).first()
    return (gain_count + 1) / ((total_ubiquity or 0) - (exported_ubiquity or 0) + 2)
