"""Tests for jobs that repartition once: shuffles, output files, and partition edge cases."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    row_multiset,
    parquet_file_mtimes,
    physical_plan,
    run_sql,
    write_inputs,
)
from tests.samples import NAN, generate_dirty_tables
from tests.test_storage import make_trade_df
from tradeloom.operators.totals import union_facts
from tradeloom.plans import harmonisation
from tradeloom.plans.rebuild import collect_table_stats, rebuild
from tradeloom.plans.summary import read_facts
from tradeloom.queries.facts import FULL_REBUILD_SQL, SUMMARY_TABLES_SQL
from tradeloom.queries.harmonisation import CONSOLIDATED_TRADE_SQL
from tradeloom.schemas import FILING_KEYS
from tradeloom.sources import mounted
from tradeloom.sources.dealing import build_partitioner
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import Outputs

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def shuffles(monkeypatch):
    """Record the origins of reporter-keyed shuffles for each reporter-partitioned table written."""
    origins_by_table = {}
    original_add_folders = mounted.add_folders

    def add_folders_spy(df, location, folders):
        plan = physical_plan(df)
        origins = re.findall(r"hashpartitioning\([^)]*reporter_iso[^)]*\), (\w+)", plan)
        origins_by_table.setdefault(Path(location.path).name, set()).update(origins)
        original_add_folders(df, location, folders)

    monkeypatch.setattr(mounted, "add_folders", add_folders_spy)
    return origins_by_table


def count_files_per_partition(root):
    return Counter(
        str(Path(path).parent)
        for path in parquet_file_mtimes(root)
        if "reporter_iso=" in path
    )


def cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_rebuild_needs_no_extra_shuffle_to_aggregate_or_write_reporter_partitions(
    spark, worked, tmp_path, shuffles
):
    cached_before = cached_rdd_ids(spark)
    rebuild(worked, Outputs(spark, tmp_path))
    assert list(shuffles.values()) == 10 * [{"REPARTITION_BY_NUM"}]
    assert cached_rdd_ids(spark) <= cached_before


def test_resume_writes_years_without_extra_shuffle(
    spark, worked, worked_folder, tmp_path, shuffles
):
    outputs = Outputs(spark, tmp_path)
    partial_rows = [(4, "export", 1990, "left over", "bbb", "0101", 1.0)]
    table = outputs.consolidated_trade().write(
        make_trade_df(spark, partial_rows), [1990]
    )
    shuffles.clear()
    harmonisation.resume(worked, outputs, years_per_step=100)
    assert list(shuffles.values()) == 7 * [{"REPARTITION_BY_NUM"}]
    assert_same_table(table.scan(), run_sql(worked_folder, CONSOLIDATED_TRADE_SQL))


def test_rebuild_of_dirty_data_is_correct_when_skewed_filing_is_rebalanced(
    spark, tmp_path, setting, shuffles
):
    setting(ADVISORY_SIZE, "64k")
    tables = generate_dirty_tables()
    skewed_keys = [("export", 2015, "aaa", f"p{i % 1500}") for i in range(2000)]
    tables["trade_hs92"] = [
        *tables["trade_hs92"],
        *[(6, *keys, None, 1.0) for keys in skewed_keys],
    ]
    tables["trade_sitc1"] = [
        *tables["trade_sitc1"],
        *[(5, *keys, None, 2.0) for keys in skewed_keys],
    ]
    input_dir = write_inputs(tmp_path / "in", tables)
    outputs = Outputs(spark, tmp_path / "out")
    rebuild(Inputs(spark, input_dir), outputs)

    assert all(
        "REBALANCE_PARTITIONS_BY_COL" in origins for origins in shuffles.values()
    )
    assert_same_table(
        collect_table_stats(outputs), run_sql(input_dir, FULL_REBUILD_SQL)
    )
    assert_same_table(
        union_facts(read_facts(outputs)), run_sql(input_dir, SUMMARY_TABLES_SQL)
    )


def test_null_and_empty_reporters_share_partition_and_are_aggregated_together(
    spark, tmp_path
):
    reporter_values = [(None, 1.0), (None, 1.0), ("", 4.0), ("aaa", NAN), ("aaa", None)]
    rows = [
        (5, "export", 1990, reporter, "bbb", None, value)
        for reporter, value in reporter_values
    ]
    inputs = Inputs(spark, write_inputs(tmp_path / "in", {"trade_sitc2": rows}))
    outputs = Outputs(spark, tmp_path / "out")
    harmonisation.harmonise(inputs, outputs)

    def read_rows(table):
        return row_multiset(
            table.read().select("reporter_iso", "commodity_code", "trade_value_usd")
        )

    expected_detail = [("", "999999", 2), ("", "999999", 4), ("aaa", "999999", 0)]
    assert read_rows(outputs.six_digit_trade()) == row_multiset(expected_detail)
    expected_totals = row_multiset([("", "9999", 6), ("aaa", "9999", 0)])
    assert (
        read_rows(outputs.staged("sitc2"))
        == read_rows(outputs.consolidated_trade())
        == expected_totals
    )


def test_writes_one_file_per_partition_when_some_sources_are_empty(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(5, "export", 1970, "aaa", f"p{i}", "00111", 1.0) for i in range(50)]
    inputs = Inputs(spark, write_inputs(tmp_path / "in", {"trade_sitc1": rows}))
    harmonisation.harmonise(inputs, Outputs(spark, tmp_path / "out"))
    assert list(count_files_per_partition(tmp_path / "out").values()) == [1, 1, 1]


def test_skewed_partition_is_split_across_tasks(spark, tmp_path, setting):
    setting(ADVISORY_SIZE, "64k")
    hot_key = [F.lit(value) for value in (6, "export", 1990, "hot", "bbb", "010111")]
    small_df = make_trade_df(spark, [(6, "export", 1990, "aaa", "bbb", "010111", 1.0)])
    skewed_df = small_df.union(spark.range(0, 100_000, 1, 8).select(*hot_key, "id"))
    outputs = Outputs(spark, tmp_path)
    harmonisation.write_series({"hs92": skewed_df}, None, outputs)

    file_counts = count_files_per_partition(outputs.six_digit_trade().location.path)
    assert [file_counts[partition] > 1 for partition in sorted(file_counts)] == [
        False,
        True,
    ]
    consolidated_df = (
        outputs.consolidated_trade().read().select("reporter_iso", "trade_value_usd")
    )
    assert row_multiset(consolidated_df) == row_multiset(
        [("aaa", 1), ("hot", sum(range(100_000)))]
    )


def test_partition_count_scales_with_row_count(spark, setting):
    setting(ADVISORY_SIZE, "64k")

    def count_partitions(row_count):
        df = spark.range(row_count).selectExpr(
            "1990 AS year", "string(id) AS reporter_iso"
        )
        return build_partitioner(df, FILING_KEYS)(df).placed.rdd.getNumPartitions()

    assert (
        count_partitions(102_400) > 100
        and count_partitions(1) == spark.sparkContext.defaultParallelism
    )


def test_failed_job_leaves_nothing_cached(spark, worked, tmp_path):
    unmanaged_file = tmp_path / "consolidated_trade" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("not ours")
    cached_before = cached_rdd_ids(spark)
    with pytest.raises(FileExistsError, match="no job here wrote"):
        harmonisation.harmonise(worked, Outputs(spark, tmp_path))
    assert cached_rdd_ids(spark) <= cached_before
