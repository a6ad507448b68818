"""Tests for the models against reference solutions, synthetic ground truth and holdout years."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_table, make_df, run_sql
from tests.samples import NAN
from tradeloom import schemas
from tradeloom.models.clusters import cluster_export_profiles
from tradeloom.models.conversion_weights import apply_weights, learn_weights
from tradeloom.models.opportunities import export_opportunities
from tradeloom.models.outlook import export_exit_risk, export_forecast
from tradeloom.queries import models
from tradeloom.queries.facts import (
    WITH_FACTS_SQL,
    YR_COMMUNITIES_SQL,
    YRC_SQL,
    YRPC_SQL,
)
from tradeloom.queries.harmonisation import EXTRACT_SOURCE_SQL
from tradeloom.queries.indicators import REVEALED_ADVANTAGE_SQL, WITH_LINKS_SQL
from tradeloom.schemas import CODE, EXPORTS, FACTS, FILING_KEYS, LINK_KEYS, VALUE

CANDIDATE_KEYS = ["trade_flow", *FILING_KEYS, "partner_iso"]


@pytest.fixture(scope="module")
def generated(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["untidy", "generated"])
def folder(request, untidy_folder, generated):
    return untidy_folder if request.param == "untidy" else generated


def test_gravity_model_matches_numpy_least_squares(spark, folder):
    pairs = run_sql(
        folder,
        f"""
        {WITH_FACTS_SQL},
        economies AS (FROM yr LEFT JOIN countries ON country_iso = reporter_iso)
        SELECT yrp.* EXCLUDE (trade_value_usd_imp), 1 AS constant, ln(seller.trade_value_usd_exp),
               ln(buyer.trade_value_usd_imp), if(seller.continent = buyer.continent, 1, 0)
        FROM yrp JOIN economies seller USING (year, reporter_iso)
        JOIN economies buyer ON buyer.year = yrp.year AND buyer.reporter_iso = partner_iso
        WHERE yrp.trade_value_usd_exp > 0 AND buyer.trade_value_usd_imp > 0
          AND yrp.reporter_iso <> partner_iso
        """,
    )
    expected = pairs.iloc[:, :4].copy()
    for _, group in pairs.groupby("year"):
        design_matrix = group.iloc[:, 4:].to_numpy(float)
        coefficients = np.linalg.lstsq(design_matrix, np.log(group[EXPORTS]))[0]
        expected.loc[group.index, "expected_usd"] = np.exp(design_matrix @ coefficients)
    expected["performance"] = expected[EXPORTS] / expected["expected_usd"]
    assert_same_table(models.gravity_model(spark, folder), expected, tolerance=1e-7)


def test_known_conversion_weights_are_recovered(spark):
    true_weights = {
        ("A", "0101"): 0.75,
        ("A", "0102"): 0.25,
        ("B", "0102"): 1.0,
        ("B", "0103"): 0.0,
    }
    fallback_weights = {("C", "0101"): 0.5, ("C", "7403"): 0.5}
    rng = random.Random(4)
    sitc2_rows, hs92_rows = [], []
    for key in [("export", 1990, "aaa", f"p{i}") for i in range(30)]:
        amounts = {code: float(rng.randrange(1, 1000)) for code in "AB"}
        sitc2_rows += [
            (5, *key, code, amount) for code, amount in [*amounts.items(), ("A", NAN)]
        ]
        hs92_rows += [
            (6, *key, f"{h}10", amounts[code] * w)
            for (code, h), w in true_weights.items()
        ]
    sitc2_only_row = (5, "export", 1990, "bbb", "aaa", "C", 1e9)
    mappings = [
        (None, code, f"{heading}10")
        for code, heading in true_weights | fallback_weights
    ]

    weights_df = learn_weights(
        make_df(spark, hs92_rows, schemas.TRADE),
        make_df(spark, [*sitc2_rows, sitc2_only_row], schemas.TRADE),
        make_df(
            spark, [*mappings, mappings[0], (None, "A", None)], schemas.CORRELATION
        ),
    )

    actual = {(code, heading): weight for code, heading, weight in weights_df.collect()}
    assert actual == pytest.approx(true_weights | fallback_weights, abs=1e-3)


def test_learned_weights_are_near_optimal(spark, folder):
    weights = models.learned_conversion_weights(spark, folder).toPandas()
    mappings_sql = (
        "SELECT DISTINCT sitc2, left(hs92, 4) AS heading FROM product_correlation"
    )
    assert_same_table(
        weights[["sitc2", "heading"]], run_sql(folder, mappings_sql).dropna()
    )
    assert weights["weight"].min() >= 0
    assert np.allclose(weights.groupby("sitc2")["weight"].sum(), 1, rtol=0, atol=1e-9)

    detail = (
        run_sql(folder, EXTRACT_SOURCE_SQL)
        .query("source != 'sitc1'")
        .fillna({VALUE: 0})
    )
    detail = detail[detail.groupby(CANDIDATE_KEYS)["source"].transform("nunique") == 2]
    hs92_detail = detail.query("source == 'hs92'").assign(
        heading=lambda df: df[CODE].str[:4]
    )
    targets = (
        hs92_detail.groupby([*CANDIDATE_KEYS, "heading"])[VALUE]
        .sum()
        .rename("target")
        .reset_index()
    )
    weights["even"] = 1 / weights.groupby("sitc2")["weight"].transform("size")
    terms = (
        detail.query("source == 'sitc2'")
        .merge(weights, left_on=CODE, right_on="sitc2")
        .merge(targets, how="left", on=[*CANDIDATE_KEYS, "heading"])
        .fillna({"target": 0})
    )
    group_ids = terms.groupby([*CANDIDATE_KEYS, "heading"]).ngroup()
    residuals = {
        name: (terms[VALUE] * terms[name]).groupby(group_ids).transform("sum")
        - terms["target"]
        for name in ("even", "weight")
    }
    loss_reduction = (
        (residuals["even"] ** 2 - residuals["weight"] ** 2)
        .groupby(group_ids)
        .first()
        .sum()
    )
    # The loss is convex, so its linearisation at the learned weights bounds any further improvement.
    terms["slope"] = 2 * terms[VALUE] * residuals["weight"]
    gradients = terms.groupby(["sitc2", "heading", "weight"], as_index=False)[
        "slope"
    ].sum()
    duality_gap = (
        gradients["slope"] @ gradients["weight"]
        - gradients.groupby("sitc2")["slope"].min().sum()
    )
    assert duality_gap <= 0.001 * loss_reduction


@pytest.mark.parametrize(
    ("limit", "complaint"),
    [("max_steps", "did not converge"), ("max_group_terms", "more than 1")],
)
def test_learn_weights_raises_when_limit_is_exceeded(untidy, limit, complaint):
    input_dfs = untidy.raw("hs92"), untidy.raw("sitc2"), untidy.correlation()
    with pytest.raises(Exception, match=complaint):
        learn_weights(*input_dfs, **{limit: 1}).collect()


def test_apply_weights_omits_zero_weight_headings(spark):
    detail_df = make_df(
        spark, [(5, "export", 1980, "aaa", "bbb", "A", 8.0)], schemas.TRADE
    )
    weights_df = make_df(
        spark, [("A", "0101", 1.0), ("A", "0102", 0.0)], schemas.CONVERSION_WEIGHTS
    )
    assert apply_weights(detail_df, weights_df).select(CODE, VALUE).collect() == [
        ("0101", 8.0)
    ]


def test_weighted_conversion_preserves_totals_per_key(spark, untidy_folder):
    converted_df = models.convert_sitc2_weighted(spark, untidy_folder)
    detail = run_sql(untidy_folder, EXTRACT_SOURCE_SQL).query("source == 'sitc2'")
    expected = detail.groupby(CANDIDATE_KEYS, as_index=False)[VALUE].sum()
    assert_same_table(
        converted_df.groupBy(CANDIDATE_KEYS).agg(F.sum(VALUE).alias(VALUE)),
        expected,
        1e-9,
    )


def test_apply_weights_allocates_values_and_preserves_total(spark):
    key = ("export", 1980, "aaa", "bbb")
    rows = [(5, *key, "A", 100.0), (5, *key, "A", NAN), (5, *key, None, 7.0)]
    weights_df = make_df(
        spark, [("A", "0101", 0.75), ("A", "0102", 0.25)], schemas.CONVERSION_WEIGHTS
    )
    allocated_df = apply_weights(make_df(spark, rows, schemas.TRADE), weights_df)
    assert dict(allocated_df.select(CODE, VALUE).collect()) == {
        "0101": 75,
        "0102": 25,
        "9999": 7,
    }


def test_clustering_converges_with_correct_centroid_distances(spark, folder):
    exports = run_sql(folder, YR_COMMUNITIES_SQL).dropna().query(f"{EXPORTS} > 0")
    pivoted = exports.pivot(
        index=list(FILING_KEYS), columns="community_code", values=EXPORTS
    ).fillna(0)
    profiles = pivoted.div(pivoted.sum(axis=1), axis=0).sort_index()
    actual = models.export_profile_clusters(spark, folder).toPandas()
    actual = actual.set_index(list(FILING_KEYS)).sort_index()
    assert actual.index.equals(profiles.index)
    assert set(actual["cluster"]) == set(range(8))

    centroids = profiles.groupby(actual["cluster"]).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        actual["distance"], distances[np.arange(len(actual)), actual["cluster"]]
    )
    assert np.allclose(actual["distance"], distances.min(axis=1), atol=1e-6)


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, distinct):
    rows = [
        (1900 + i, "aaa", community, amount, 0.0)
        for i in range(60)
        for community, amount in (("01", 1.0), ("02", 1.0 + min(i, distinct - 1)))
    ]
    actual = cluster_export_profiles(
        make_df(spark, rows, FACTS["yr_communities"])
    ).toPandas()
    assert (len(actual), set(actual["cluster"])) == (60, set(range(distinct)))
    assert np.allclose(actual["distance"], 0)


def test_clustering_raises_when_not_converged(spark):
    rng = random.Random(5)
    rows = [
        (year, "aaa", code, rng.random(), 0.0) for year in range(300) for code in "123"
    ]
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_export_profiles(
            make_df(spark, rows, FACTS["yr_communities"]), max_iterations=1
        )


def test_forecast_covers_eligible_series_and_beats_naive_baseline(spark, folder):
    expected = run_sql(
        folder,
        f"""
        {WITH_FACTS_SQL}
        SELECT reporter_iso, commodity_code,
               sum(if(year = 2019, trade_value_usd_exp, 0)) AS previous_usd,
               sum(if(year = 2020, trade_value_usd_exp, 0)) AS actual_usd
        FROM yrc WHERE reporter_iso IN (SELECT reporter_iso FROM yr WHERE year = 2020)
        GROUP BY ALL HAVING previous_usd > 0
        """,
    )
    forecasts = models.export_forecast(spark, folder).toPandas()
    assert_same_table(forecasts.drop(columns="forecast_usd"), expected)
    assert forecasts["forecast_usd"].between(0, 1e18).all()
    if len(forecasts) >= 250:
        log_values = np.log1p(forecasts[["forecast_usd", "previous_usd"]])
        msle = (log_values.sub(np.log1p(forecasts["actual_usd"]), axis=0) ** 2).mean()
        assert msle["forecast_usd"] <= 0.9 * msle["previous_usd"]


def test_exit_risk_covers_eligible_links_and_beats_base_rate(spark, folder):
    examples = run_sql(
        folder,
        f"""
        {WITH_LINKS_SQL}
        SELECT now.year, unnest(now.link), now.exports AS trade_value_usd_exp,
               coalesce(later.exports, 0) = 0 AS lapsed
        FROM links now LEFT JOIN links later ON later.link = now.link AND later.year = now.year + 1
        SEMI JOIN yr ON yr.reporter_iso = now.link.reporter_iso AND yr.year = now.year + 1
        WHERE now.exports > 0
        """,
    )
    predictions = models.export_exit_risk(spark, folder).toPandas()
    expected = examples.query("year == 2019").drop(columns="year")
    assert_same_table(predictions.drop(columns="exit_probability"), expected)
    assert predictions["exit_probability"].between(0, 1).all()
    if len(predictions) >= 250:
        base_rate = examples.query("year <= 2018")["lapsed"].mean()
        brier_score = (
            (predictions["exit_probability"] - predictions["lapsed"]) ** 2
        ).mean()
        assert brier_score <= 0.95 * ((base_rate - predictions["lapsed"]) ** 2).mean()


def candidates_with_outcomes(input_dir):
    advantage = run_sql(input_dir, REVEALED_ADVANTAGE_SQL)
    base = advantage.query("year == 2015")

    def to_pairs(df):
        return set(zip(df["reporter_iso"], df[CODE]))

    existing_pairs = to_pairs(base.query("advantaged"))
    future_pairs = to_pairs(advantage.query("advantaged & year > 2015"))
    all_pairs = {
        (reporter, code)
        for reporter in set(base["reporter_iso"])
        for code in set(base[CODE])
    }
    return {pair: pair in future_pairs for pair in all_pairs - existing_pairs}


def test_recommendation_precision_beats_base_rate(spark, generated):
    candidates = candidates_with_outcomes(generated)
    recommendations = models.export_opportunities(spark, generated).collect()
    assert all(
        candidates[row.reporter_iso, row[CODE]] == row.gained for row in recommendations
    )
    assert np.mean([row.gained for row in recommendations]) >= 1.5 * np.mean(
        list(candidates.values())
    )


def test_opportunity_training_includes_earliest_years(spark):
    history = [
        (1965, "0101", 0.9, False),
        (1966, "0101", 1.5, True),
        (2015, "0102", 0.9, False),
    ]
    schema = "year int, commodity_code string, rca double, advantaged boolean"
    advantage_df = make_df(spark, history, schema).withColumn(
        "reporter_iso", F.lit("aaa")
    )
    assert export_opportunities(advantage_df).first().score == pytest.approx(2 / 3)


def test_top_k_opportunities_match_full_ranking(spark, folder):
    advantage_df = spark.createDataFrame(run_sql(folder, REVEALED_ADVANTAGE_SQL))
    full_ranking = export_opportunities(advantage_df, count=500).toPandas()
    outcomes = full_ranking.set_index(["reporter_iso", CODE], verify_integrity=True)[
        "gained"
    ]
    assert outcomes.to_dict() == candidates_with_outcomes(folder)
    assert np.isfinite(full_ranking["score"]).all()
    assert_same_table(
        export_opportunities(advantage_df, count=3),
        full_ranking.query("rank <= 3"),
        1e-6,
    )


@pytest.mark.parametrize(
    ("model", "sql", "last_seen", "changed", "kept"),
    [
        (
            export_forecast,
            YRC_SQL,
            2019,
            EXPORTS,
            ["reporter_iso", CODE, "forecast_usd"],
        ),
        (export_exit_risk, YRPC_SQL, 2019, EXPORTS, [*LINK_KEYS, "exit_probability"]),
        (
            export_opportunities,
            REVEALED_ADVANTAGE_SQL,
            2015,
            "advantaged",
            [*LINK_KEYS[::2], "score"],
        ),
    ],
    ids=["forecast", "exit_risk", "opportunities"],
)
def test_holdout_years_do_not_leak_into_predictions(
    spark, untidy_folder, model, sql, last_seen, changed, kept
):
    df = spark.createDataFrame(run_sql(untidy_folder, sql))
    zero = F.lit(0).cast(df.schema[changed].dataType)
    masked_col = F.when(F.col("year") > last_seen, zero).otherwise(F.col(changed))
    assert_same_table(
        model(df.withColumn(changed, masked_col))[kept], model(df)[kept], 1e-6
    )


def test_models_fall_back_to_baselines_without_training_data(spark):
    rows = [
        (2019, "aaa", "bbb", None, 50.0, 0.0),
        (2020, "aaa", "bbb", "0101", 0.0, 1.0),
    ]
    yrpc_df = make_df(spark, rows, FACTS["yrpc"])
    assert export_forecast(yrpc_df.drop("partner_iso")).first()[2:] == pytest.approx(
        (50, 0, 50)
    )
    assert export_exit_risk(yrpc_df).first()[-2:] == (True, 0.5)
