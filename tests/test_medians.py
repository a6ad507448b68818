"""Tests for exact medians, using NumPy as the reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df
from tradeloom.operators.medians import exact_median


def test_exact_median_matches_numpy_for_small_and_large_groups(spark):
    rng = np.random.default_rng(1)
    groups = {size: rng.lognormal(size=size) for size in (1, 2, 50, 51, 52, 4000, 4001)}
    groups[0] = np.repeat([1.0, 9.0], 500)
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = make_df(
        spark, [*rows, (1, None), (7, None)], "key int, value double"
    ).repartition(5)
    actual = dict(exact_median(df, ["key"], F.col("value"), accuracy=50).collect())
    assert actual == pytest.approx(
        {key: np.median(values) for key, values in groups.items()}, 1e-14
    )
