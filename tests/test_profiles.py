"""Compare approximate statistics with exact results for groups below and above the sketch size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import run_sql
from tradeloom.operators.frames import union_with_label
from tradeloom.quality import profiles
from tradeloom.queries import quality
from tradeloom.queries.harmonisation import EXTRACT_SOURCE_SQL, ROLLUP_CODES_SQL
from tradeloom.schemas import CODE, FLOW_LINK_KEYS, VALUE


def make_trade_links(spark, start, end, year=1990):
    return spark.range(start, end).select(
        F.lit("export").alias("trade_flow"),
        F.lit(year).alias("year"),
        F.lit("aaa").alias("reporter_iso"),
        F.lit("bbb").alias("partner_iso"),
        F.col("id").cast("string").alias(CODE),
        F.col("id").cast("double").alias(VALUE),
    )


def test_distinct_links_on_dirty_data(spark, untidy_folder):
    detail_pdf = run_sql(untidy_folder, EXTRACT_SOURCE_SQL)
    groups = dict(iter(detail_pdf.groupby(["source", "year"])))
    groups |= {
        (source, None): group_pdf for source, group_pdf in detail_pdf.groupby("source")
    }
    result_rows = quality.approx_distinct_links(spark, untidy_folder).collect()
    assert len(result_rows) == len(groups)
    for source, year, row_count, estimate in result_rows:
        group_pdf = groups[source, year]
        assert row_count == len(group_pdf)
        assert estimate == pytest.approx(
            len(group_pdf.drop_duplicates(FLOW_LINK_KEYS)), rel=0.01
        )


def test_distinct_links_total_deduplicates_across_years(spark):
    links_df = make_trade_links(spark, 0, 300_000).union(
        make_trade_links(spark, 100_000, 500_000, 1991)
    )
    result_df = profiles.distinct_links(union_with_label({"hs92": links_df})).select(
        "year", "link_estimate"
    )
    expected = {1990: 300_000, 1991: 400_000, None: 500_000}
    assert dict(result_df.collect()) == pytest.approx(expected, rel=0.03)


def test_quantiles_on_dirty_data(spark, untidy_folder):
    detail_pdf = run_sql(untidy_folder, EXTRACT_SOURCE_SQL).dropna(subset=VALUE)
    groups = detail_pdf.groupby(["source", "trade_flow", "year"])[VALUE]
    result_rows = quality.approx_value_quantiles(spark, untidy_folder).collect()
    assert len(result_rows) == groups.ngroups
    for row in result_rows:
        sorted_values = np.sort(groups.get_group(row[:3]))
        assert row.value_count == len(sorted_values)
        for name, probability in profiles.QUANTILES.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert np.abs(ranks - probability * len(sorted_values)).min() <= 1


def test_quantiles_of_large_group(spark):
    (row,) = profiles.value_quantiles(
        union_with_label({"hs92": make_trade_links(spark, 1, 500_001)})
    ).collect()
    assert row[-3:] == pytest.approx((250_000, 450_000, 495_000), abs=100)


def test_source_overlap_is_exact_for_small_years(spark, untidy_folder):
    staged_pdf = run_sql(untidy_folder, ROLLUP_CODES_SQL)
    links_by_group = {
        key: set(group_pdf[list(FLOW_LINK_KEYS)].itertuples(index=False))
        for key, group_pdf in staged_pdf.groupby(["year", "source"])
    }
    expected = [
        (year, a, b, len(links_a | links_b), len(links_a & links_b))
        for (year, a), links_a in links_by_group.items()
        for (other_year, b), links_b in links_by_group.items()
        if year == other_year and a < b
    ]
    assert sorted(
        quality.approx_source_overlap(spark, untidy_folder).collect()
    ) == sorted(expected)


def test_source_overlap_of_large_year(spark):
    id_ranges = {"hs92": (0, 400_000), "sitc1": (300_000, 600_000)}
    links_df = union_with_label(
        {
            source: make_trade_links(spark, *bounds)
            for source, bounds in id_ranges.items()
        }
    )
    (row,) = profiles.source_overlap(links_df).collect()
    assert row[-2:] == pytest.approx((600_000, 100_000), abs=0.03 * 600_000)
