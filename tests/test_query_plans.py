"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from tests.helpers import row_multiset, physical_plan
from tradeloom.operators.extraction import extract
from tradeloom.queries import derived
from tradeloom.queries.catalog import QUERIES
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import PartitionLayout, Outputs


def count_trade_shuffles(plan):
    return len(re.findall(r"Exchange hashpartitioning\([^)]*reporter_iso", plan))


def count_trade_scans(plan):
    return len(re.findall(r"FileScan parquet \[[^\]]*partner_iso", plan))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("consolidate_sources", 1),
        ("source_provenance", 1),
        ("zero_to_missing", 1),
        ("net_flows", 1),
        ("world_total_check", 1),
        ("lookup_integrity", 1),
        ("approx_distinct_links", 0),
        ("approx_source_overlap", 0),
        ("balance_and_growth", 2),
        ("series_outliers", 2),
    ],
)
def test_each_source_is_scanned_once_without_python_udfs(
    spark, worked_folder, name, shuffles
):
    plan = physical_plan(QUERIES[name](spark, worked_folder))
    assert (count_trade_scans(plan), count_trade_shuffles(plan)) == (3, shuffles)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["top_partners", "top_export_products"])
def test_rankings_apply_limit_before_shuffle_and_reuse_scans(
    spark, worked_folder, name
):
    result_df = QUERIES[name](spark, worked_folder)
    result_df.collect()
    final_plan = physical_plan(result_df).split("Initial Plan")[0]
    assert re.search("WindowGroupLimit .*Partial", final_plan)
    assert count_trade_scans(final_plan) == 3


def test_extraction_filters_are_pushed_down(spark, worked, tmp_path, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    assert "EqualTo(aggregate_level,6)" in physical_plan(
        extract(worked.raw("hs92"), "hs92")
    )

    Outputs(spark, tmp_path, PartitionLayout.BY_FLOW).raw("hs92").write(
        worked.raw("hs92")
    )
    plan = physical_plan(extract(Inputs(spark, tmp_path).raw("hs92"), "hs92"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#\d+ >= 1988[^\]]*level#\d+ = 6", plan
    )
    assert "Not(EqualTo(partner_iso,wld))" in plan


def test_revision_impact_reads_only_revised_filings(spark, untidy_folder, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(QUERIES["revision_impact"](spark, untidy_folder))
    raw_scans = [
        line for line in plan.splitlines() if f"{untidy_folder}/trade_" in line
    ]
    assert len(raw_scans) == 3
    assert all(
        re.search(r"PushedFilters: .*In\(year, \[(1976,)?2015,2019]", s)
        for s in raw_scans
    )
    assert all(
        re.search(r"PushedFilters: .*In\(reporter_iso, ", scan) for scan in raw_scans
    )


def test_concordances_are_broadcast_only_below_threshold(untidy, setting):
    broadcast_df = derived.consolidated(untidy)
    assert physical_plan(broadcast_df).count("BroadcastHashJoin") == 3
    expected = row_multiset(broadcast_df)

    setting("spark.sql.autoBroadcastJoinThreshold", "10")
    shuffled_df = derived.consolidated(untidy)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert row_multiset(shuffled_df) == expected
