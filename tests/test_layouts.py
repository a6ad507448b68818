"""Tests that catalog queries write the default partition layout, even for small inputs."""

import re
from pathlib import Path

import pytest

from tests.helpers import (
    assert_same_table,
    row_multiset,
    parquet_file_mtimes,
    partition_columns,
    physical_plan,
    run_sql,
)
from tests.test_storage import ROWS, make_trade_df
from tradeloom.plans.rebuild import publish_manifest
from tradeloom.queries.catalog import QUERIES
from tradeloom.queries.facts import FOLDER_TOTALS_SQL
from tradeloom.schemas import DIMENSIONS, FILING_KEYS, PARTITION_COLUMNS
from tradeloom.sources.folders import write_partitioned
from tradeloom.sources.outputs import PartitionLayout, Outputs
from tradeloom.sources.scratch import CHECKPOINT_SETTING
from tradeloom.sources.tables import Table

SIX_DIGIT_PARTITIONING = {"six_digit_trade": ("source", *PARTITION_COLUMNS)}
SERIES_PARTITIONING = {"consolidated_trade": PARTITION_COLUMNS}
HARMONISED_PARTITIONING = {
    **SIX_DIGIT_PARTITIONING,
    **dict.fromkeys(["staged_hs92", "staged_sitc1", "staged_sitc2"], PARTITION_COLUMNS),
    **SERIES_PARTITIONING,
}
SUMMARY_PARTITIONING = {
    **dict.fromkeys(["yrpc", "yrp", "yrc"], FILING_KEYS),
    **dict.fromkeys(["yr", "yc", "yr_groups", "yr_communities"], ("year",)),
    **dict.fromkeys(DIMENSIONS, ()),
}
EXPECTED_PARTITIONING = {
    "consolidated_trade": HARMONISED_PARTITIONING,
    "rollup_hs92": {**SIX_DIGIT_PARTITIONING, "staged_hs92": PARTITION_COLUMNS},
    "convert_sitc1": {**SIX_DIGIT_PARTITIONING, "staged_sitc1": PARTITION_COLUMNS},
    "convert_sitc2": {**SIX_DIGIT_PARTITIONING, "staged_sitc2": PARTITION_COLUMNS},
    "six_digit_trade": SIX_DIGIT_PARTITIONING,
    "scan_slice": {"trade_hs92": PARTITION_COLUMNS},
    "yrpc": {"yrpc": FILING_KEYS},
    "yrp": {"yrp": FILING_KEYS},
    "yrc": {"yrc": FILING_KEYS},
    "summary_tables": {**SERIES_PARTITIONING, **SUMMARY_PARTITIONING},
    "full_rebuild": {**HARMONISED_PARTITIONING, **SUMMARY_PARTITIONING},
}


@pytest.fixture
def find_root(setting, tmp_path):
    """Redirect query output to `tmp_path` and return a function that locates the output root."""
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(CHECKPOINT_SETTING, str(tmp_path))

    def find_output_root():
        (metadata_dir,) = tmp_path.glob("*/*/_tables")
        return metadata_dir.parent

    return find_output_root


@pytest.mark.parametrize("name", EXPECTED_PARTITIONING)
def test_query_writes_expected_partition_layout(spark, worked_folder, find_root, name):
    QUERIES[name](spark, worked_folder)
    actual = {
        table.name: partition_columns(table) for table in find_root().glob("[!_]*")
    }
    assert actual == {
        table: {partition_keys}
        for table, partition_keys in EXPECTED_PARTITIONING[name].items()
    }


def test_manifest_reports_stats_for_every_partition(spark, worked_folder, find_root):
    manifest_df = QUERIES["release_manifest"](spark, worked_folder)
    expected = run_sql(worked_folder, FOLDER_TOTALS_SQL)
    assert_same_table(manifest_df.drop("file_count", "size_bytes"), expected)

    root, entries = find_root(), manifest_df.collect()
    for entry in entries:
        partition_keys = EXPECTED_PARTITIONING["full_rebuild"][entry.table_name]
        partition_dir = Path(
            root, entry.table_name, *[f"{key}={entry[key]}" for key in partition_keys]
        )
        sizes = [path.stat().st_size for path in partition_dir.glob("*.parquet")]
        assert (entry.file_count, entry.size_bytes) == (len(sizes), sum(sizes))

    data_file_mtimes = {
        item
        for item in parquet_file_mtimes(root).items()
        if not item[0].startswith("manifest")
    }
    assert set(publish_manifest(Outputs(spark, root)).collect()) == set(entries)
    assert data_file_mtimes < parquet_file_mtimes(root).items()


@pytest.mark.parametrize(
    "layout", [PartitionLayout.BY_REPORTER, PartitionLayout.BY_YEAR]
)
def test_manifest_counts_each_file_once_in_single_aggregation(
    spark, tmp_path, monkeypatch, layout
):
    outputs = Outputs(spark, tmp_path, layout)
    trade_df = make_trade_df(spark, 5 * ROWS)
    table = outputs.consolidated_trade().write(trade_df)
    write_partitioned(
        trade_df, table.location, table.schema, table.folders, append=True
    )
    empty_table = outputs.staged("hs92").write(trade_df.limit(0))
    plans, original_write = [], Table.write

    def write_spy(target, df):
        plans.append(physical_plan(df))
        return original_write(target, df)

    monkeypatch.setattr(Table, "write", write_spy)
    monkeypatch.setattr(
        Outputs, "release", lambda _: {"series": table, "empty": empty_table}
    )
    monkeypatch.setattr("tradeloom.sources.mounted._BATCH_ROWS", 2)
    manifest_df = publish_manifest(outputs)

    assert len(re.findall("Exchange hashpartitioning", plans[0])) == 2
    sizes = [
        path.stat().st_size for path in Path(table.location.path).rglob("*.parquet")
    ]
    totals_df = manifest_df.groupBy().sum(
        "row_count", "total_usd", "file_count", "size_bytes"
    )
    assert row_multiset(totals_df) == row_multiset([(60, 110, len(sizes), sum(sizes))])
    assert row_multiset(manifest_df.select("file_count").distinct()) == row_multiset(
        [(2,)]
    )
