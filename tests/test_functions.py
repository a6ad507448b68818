"""Tests for scalar, aggregate and window column expressions."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from tests.helpers import make_df
from tests.samples import NAN
from tradeloom.functions import codes, series, values


def evaluate(spark, expression, data_type, inputs):
    df = make_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_null_and_nan_become_zero(spark):
    actual = evaluate(spark, values.missing_to_zero("x"), "double", [None, NAN, -2.0])
    assert actual == [0, 0, -2]


def test_zero_becomes_null(spark):
    actual = evaluate(
        spark, values.zero_to_missing("x"), "double", [0.0, -0.0, 3.0, None]
    )
    assert actual == [None, None, 3, None]


def test_total_distinguishes_no_rows_from_missing_values(spark):
    df = make_df(
        spark,
        [("a", None), ("a", NAN), ("b", 2.0), ("b", NAN)],
        "kind string, x double",
    )
    sums = [values.total("x", F.col("kind") == kind) for kind in "abc"]
    assert df.agg(*sums, values.total_or_zero("x", F.lit(False))).first() == (
        0,
        2,
        None,
        0,
    )


def test_net_value_requires_gross_flow_and_is_clamped_at_zero(spark):
    pairs = [(9.0, 4.0), (9.0, None), (4.0, 9.0), (None, -4.0), (-1.0, -4.0)]
    net_df = make_df(spark, pairs, "a double, b double").select(
        values.net_value("a", "b")
    )
    assert [net for (net,) in net_df.collect()] == [5, 9, 0, None, 3]


def test_decimals_stay_exact(spark):
    amounts = [(Decimal("0.10"), Decimal("0.30")), (Decimal("0.20"), None)]
    df = make_df(spark, amounts, "a decimal(18,2), b decimal(18,2)")
    net_df = df.agg(values.net_value(values.total("a"), values.total("b")))
    assert isinstance(net_df.schema[0].dataType, DecimalType)
    assert net_df.first() == (0,)


def test_map_columns_transforms_only_columns_of_given_type(spark):
    df = make_df(spark, [(None, None, NAN)], "code string, count int, amount double")
    assert values.map_columns(df, NumericType, values.missing_to_zero).first() == (
        None,
        0,
        0,
    )


def test_key_prefix_is_stripped_through_last_equals_sign(spark):
    inputs = ["year=1990", "a=b=c", "plain", "a\nb=c", "empty=", None]
    actual = evaluate(spark, codes.strip_key_prefix("x"), "string", inputs)
    assert actual == ["1990", "c", "plain", "c", "", None]


def test_heading_of_leaves_short_codes_unchanged(spark):
    actual = evaluate(
        spark, codes.heading_of("x"), "string", ["010111", "01", "", None]
    )
    assert actual == ["0101", "01", "", None]


def test_require_non_null_raises_on_null(spark):
    with pytest.raises(SparkRuntimeException, match="no code"):
        evaluate(spark, codes.require_non_null("x", "no code"), "string", ["01", None])


@pytest.mark.parametrize("years", [[], [3], [2, 3, 4], [4, 1, 4], range(0, 9, 2)])
def test_year_filters_keep_exactly_the_given_years(spark, years):
    filtered_df = spark.range(9).toDF("year").where(codes.in_years(years))
    assert {row.year for row in filtered_df.collect()} == set(years)


def test_year_gap_gives_null_lag_and_starts_new_run(spark):
    rows = [("a", 1990, 1.0), ("a", 1991, 2.0), ("a", 1993, 3.0), ("b", 1992, 4.0)]
    df = make_df(spark, rows, "name string, year int, x double")
    result_df = df.select(
        "x",
        series.value_at_year_offset("x", ["name"], -1),
        series.consecutive_run_id(["name"]),
    )
    _, lagged_values, run_ids = zip(*result_df.orderBy("x").collect())
    assert lagged_values == (None, 1, None, None)
    assert run_ids[0] == run_ids[1] != run_ids[2]
