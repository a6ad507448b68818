"""Check that splicing recovers series with synthetic level shifts between classifications."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, run_sql
from tradeloom.indicators.splicing import splice_series
from tradeloom.operators.consolidation import source_sums
from tradeloom.queries.harmonisation import SOURCE_PROVENANCE_SQL, source_provenance
from tradeloom.queries.indicators import splice_classification_breaks
from tradeloom.schemas import FLOW_CELL_KEYS, SOURCED_TRADE, VALUE

# Ratio of the trade covered by each source's code to the true trade value.
COVERAGE = {"hs92": 1.0, "sitc2": 2.0, "sitc1": 0.25}


def true_value(year):
    return 100 * 1.1 ** (year - 1980)


def make_source_rows(source, years, partner="bbb", code="0101"):
    return [
        (
            source,
            4,
            "export",
            year,
            "aaa",
            partner,
            code,
            COVERAGE[source] * true_value(year),
        )
        for year in years
    ]


def splice(spark, rows):
    spliced_df = splice_series(source_sums(make_df(spark, rows, SOURCED_TRADE)))
    return spliced_df.orderBy("partner_iso", "year").toPandas()


@pytest.mark.parametrize("code", ["0101", None])
def test_factors_are_chained_through_intermediate_source(spark, code):
    year_ranges = {
        "sitc1": range(1970, 1980),
        "sitc2": range(1976, 1992),
        "hs92": range(1988, 1999),
    }
    result_pdf = splice(
        spark,
        [
            row
            for item in year_ranges.items()
            for row in make_source_rows(*item, code=code)
        ],
    )
    assert np.allclose(result_pdf["spliced_usd"], true_value(np.arange(1970, 1999)))
    assert not np.allclose(result_pdf[VALUE], result_pdf["spliced_usd"])
    assert tuple(result_pdf.loc[0, ["basis", "source", "evidence"]]) == (
        "hs92",
        "sitc1",
        "series",
    )


def test_single_outlier_year_does_not_affect_factor(spark):
    outlier = ("sitc2", 4, "export", 1990, "aaa", "bbb", "0101", 1e9)
    rows = [
        *make_source_rows("sitc2", range(1980, 1993)),
        *make_source_rows("hs92", range(1988, 1999)),
        outlier,
    ]
    assert splice(spark, rows).loc[0, "factor"] == pytest.approx(0.5)


def test_noisy_overlap_years_keep_basis_source_values(spark):
    years = range(1988, 1999)
    noisy_rows = [
        (*row[:-1], row[-1] * (0.7, 1, 1.4)[row[3] % 3])
        for row in make_source_rows("sitc2", years)
    ]
    result_pdf = splice(spark, noisy_rows + make_source_rows("hs92", years))
    assert np.allclose(result_pdf["spliced_usd"], true_value(result_pdf["year"]))
    assert set(result_pdf["source"]) == {"hs92"}


@pytest.mark.parametrize("code", ["0101", None])
def test_series_without_overlap_falls_back_to_reporter_level_factor(spark, code):
    years = range(1988, 1992)
    overlapping = make_source_rows("sitc2", years, code=code) + make_source_rows(
        "hs92", years, code=code
    )
    non_overlapping = make_source_rows("sitc2", [1987], "ccc", code) + make_source_rows(
        "hs92", [1988], "ccc", code
    )
    result_pdf = splice(spark, overlapping + non_overlapping).query(
        "partner_iso == 'ccc'"
    )
    assert list(result_pdf["evidence"]) == ["reporter", "basis"]
    assert np.allclose(result_pdf["spliced_usd"], true_value(result_pdf["year"]))


def test_values_are_unchanged_when_no_series_overlaps(spark):
    result_pdf = splice(
        spark, make_source_rows("sitc2", [1987]) + make_source_rows("hs92", [1988])
    )
    assert list(result_pdf["evidence"]) == ["none", "basis"]
    assert list(result_pdf["spliced_usd"]) == list(result_pdf[VALUE])


def test_returns_one_finite_value_per_cell_on_dirty_data(spark, untidy_folder):
    result_pdf = splice_classification_breaks(spark, untidy_folder).toPandas()
    assert len(result_pdf) == len(run_sql(untidy_folder, SOURCE_PROVENANCE_SQL))
    assert (
        np.isfinite(result_pdf["spliced_usd"]).all()
        and (result_pdf["factor"] > 0).all()
    )


def test_splicing_reduces_error_on_held_out_hs92_years(spark, data_root):
    cells_df = source_provenance(spark, str(data_root / "sf0.01"))
    is_held_out = F.col("year") < 2000
    masked_df = cells_df.withColumn("hs92_usd", F.when(~is_held_out, F.col("hs92_usd")))
    holdout_df = cells_df.where(is_held_out).select(
        *FLOW_CELL_KEYS, "hs92_usd", "sitc2_usd", "sitc1_usd"
    )
    error_exprs = [
        F.avg(F.abs(F.ln(estimate) - F.ln("hs92_usd")))
        for estimate in ("spliced_usd", F.greatest("sitc2_usd", "sitc1_usd"))
    ]
    spliced_error, unspliced_error = (
        splice_series(masked_df)
        .join(holdout_df, list(FLOW_CELL_KEYS))
        .agg(*error_exprs)
        .first()
    )
    assert spliced_error < unspliced_error
