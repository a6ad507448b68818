"""Tests for reporter partitions on a mounted file system, which tasks read and write directly."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, parquet_file_mtimes
from tests.test_storage import NEW_1991, ROWS, make_failing_df, make_trade_df
from tradeloom.plans.harmonisation import resume
from tradeloom.queries.catalog import QUERIES
from tradeloom.schemas import PARTITION_COLUMNS, VALUE
from tradeloom.sources import tables
from tradeloom.sources.outputs import PartitionLayout, Outputs
from tradeloom.sources.scratch import CHECKPOINT_SETTING

SPECIAL_CHARACTER_ROWS = [*ROWS, (6, "export", 1990, "{a,*}:+%41", "bbb", "", 2.0)]


def partitions_written_by_hadoop(root):
    """Return the year partitions whose reporter directories contain Hadoop checksum files."""
    return {path.parts[-3] for path in Path(root).rglob("reporter_iso=*/.*.crc")}


def test_partition_paths_match_spark_writer(spark, tmp_path):
    trade_df = make_trade_df(
        spark,
        [*SPECIAL_CHARACTER_ROWS, (6, "import", 1991, None, "aaa", "010111", 3.0)],
    )
    trade_df.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{tmp_path}/plain")
    table = Outputs(spark, tmp_path / "out").raw("hs92").write(trade_df)
    expected_dirs, actual_dirs = (
        {Path(path).parent for path in parquet_file_mtimes(root)}
        for root in (tmp_path / "plain", table.location.path)
    )
    assert actual_dirs == expected_dirs and not partitions_written_by_hadoop(
        tmp_path / "out"
    )
    assert row_multiset(table.scan()) == row_multiset(table.read())


@pytest.mark.parametrize(
    "layout", [PartitionLayout.BY_REPORTER, PartitionLayout.BY_YEAR]
)
def test_scan_returns_stored_rows_for_either_writer(spark, tmp_path, layout):
    table = (
        Outputs(spark, tmp_path / "a [1] %20", layout)
        .raw("hs92")
        .write(make_trade_df(spark, SPECIAL_CHARACTER_ROWS))
    )
    assert (table.scan().dtypes, row_multiset(table.scan())) == (
        table.read().dtypes,
        row_multiset(SPECIAL_CHARACTER_ROWS),
    )
    table.write(make_trade_df(spark, NEW_1991), [1991])
    assert row_multiset(table.scan([1800, 1991, 1992])) == row_multiset(
        [*NEW_1991, ROWS[-1]]
    )
    assert (
        row_multiset(table.scan([1800]))
        == row_multiset(table.scan([], with_files=True))
        == {}
    )


def test_multi_batch_partition_is_written_as_one_sorted_file(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr("tradeloom.sources.mounted._GROUP_ROWS", 20)
    monkeypatch.setattr("tradeloom.sources.mounted._BATCH_ROWS", 9)
    rows = [(6, "export", 1990, "aaa", f"p{i:02d}", "010111", 1.0) for i in range(50)]
    table = Outputs(spark, tmp_path).raw("hs92").write(make_trade_df(spark, rows[::-1]))
    assert len(parquet_file_mtimes(tmp_path)) == 1 and table.scan().collect() == rows


def test_only_files_from_accepted_task_attempts_are_published(
    spark, tmp_path, monkeypatch
):
    trade_df = make_trade_df(spark, ROWS)
    original_map_in_arrow = type(trade_df).mapInArrow

    def map_with_discarded_attempt(df, func, schema):
        original_map_in_arrow(df, func, schema).collect()
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(trade_df), "mapInArrow", map_with_discarded_attempt)
    table = Outputs(spark, tmp_path).raw("hs92").write(trade_df)
    assert (
        row_multiset(table.read()) == row_multiset(ROWS)
        and len(parquet_file_mtimes(tmp_path)) == 5
    )


def test_failed_write_publishes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="made-up failure"):
        Outputs(spark, tmp_path).raw("hs92").write(
            make_failing_df(make_trade_df(spark, ROWS))
        )
    assert list((tmp_path / "trade_hs92").iterdir()) == []


def test_scan_raises_on_file_with_missing_column(spark, tmp_path):
    table = Outputs(spark, tmp_path).raw("hs92").write(make_trade_df(spark, ROWS))
    path = tmp_path / max(parquet_file_mtimes(tmp_path))
    pq.write_table(pq.ParquetFile(path).read().drop_columns(VALUE), path)
    with pytest.raises(Exception, match=VALUE):
        table.scan().agg(F.sum(VALUE)).collect()


@pytest.mark.parametrize(
    "name",
    [
        "consolidated_by_era",
        "full_rebuild",
        "consolidated_trade",
        "release_manifest",
        "summary_tables",
        "six_digit_trade",
        "refresh_revised_years",
        "convert_sitc1",
    ],
)
def test_job_bypasses_hadoop_for_reporter_partitions(
    spark, worked_folder, tmp_path, setting, monkeypatch, name
):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(CHECKPOINT_SETTING, str(tmp_path))
    original_read_folders = tables.read_folders

    def read_non_reporter_partitions(location, schema, folders, **options):
        assert "reporter_iso" not in folders
        return original_read_folders(location, schema, folders, **options)

    monkeypatch.setattr(tables, "read_folders", read_non_reporter_partitions)
    assert QUERIES[name](spark, worked_folder).collect()
    assert list(tmp_path.rglob("reporter_iso=*")) and not partitions_written_by_hadoop(
        tmp_path
    )


def test_resume_overwrites_only_partially_written_year(spark, untidy, tmp_path):
    outputs = Outputs(spark, tmp_path)
    partial_rows = [(4, "export", 2015, "left over", "bbb", "0101", 1.0)]
    table = outputs.consolidated_trade().write(
        make_trade_df(spark, partial_rows), [2015]
    )
    resume(untidy, outputs, [2015, 2019])
    expected_df = QUERIES["consolidate_sources"](spark, untidy.folder.path)
    assert row_multiset(table.read()) == row_multiset(
        expected_df.where("year IN (2015, 2019)")
    )
    assert partitions_written_by_hadoop(tmp_path) == {"year=2015"}
