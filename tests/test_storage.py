"""Tests for published tables, snapshot tables and scratch storage."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, parquet_file_mtimes, make_df, count_spark_jobs
from tests.samples import NAN
from tradeloom import schemas
from tradeloom.schemas import FILING_KEYS, VALUE
from tradeloom.session import preferring, run_concurrently
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import PartitionLayout, Outputs
from tradeloom.sources.scratch import CHECKPOINT_SETTING, materialize, shared_folder

ROWS = [
    (6, "export", 1990, "aaa", "bbb", "010111", 1.0),
    (6, "export", 1990, "aaa", "bbb", "010111", 1.0),
    (6, "export", 1991, "aaa", "bbb", None, NAN),
    (6, "export", 1991, "a/b =%", None, "010111", None),
    (6, "import", 1991, "", "aaa", "010111", 4.0),
    (4, "import", 1992, "007", "aaa", "0101", 5.0),
]
NEW_1991 = [(6, "export", 1991, "aaa", "ccc", "740311", 9.0)]
WITH_NEW_1991 = [row for row in ROWS if row[2] != 1991] + NEW_1991


def make_trade_df(spark, rows):
    return make_df(spark, rows, schemas.TRADE)


def make_failing_df(df):
    """Return a DataFrame that raises an error inside a task, after the job has started."""
    return df.repartition(2).withColumn(
        VALUE, F.raise_error("made-up failure").cast("double")
    )


@pytest.mark.parametrize("layout", PartitionLayout)
def test_year_overwrite_removes_stale_rows_and_preserves_other_files(
    spark, tmp_path, layout
):
    table = (
        Outputs(spark, tmp_path, layout).raw("hs92").write(make_trade_df(spark, ROWS))
    )
    assert row_multiset(table.read()) == row_multiset(ROWS)
    other_year_mtimes = {
        item
        for item in parquet_file_mtimes(tmp_path).items()
        if "year=1991" not in item[0]
    }

    table.write(make_trade_df(spark, [*NEW_1991, ROWS[0]]), years=[1991])

    assert row_multiset(table.check().read()) == row_multiset(WITH_NEW_1991)
    assert row_multiset(table.read([1800, 1991])) == row_multiset(NEW_1991)
    assert row_multiset(table.read([1800])) == row_multiset(table.read([])) == {}
    assert other_year_mtimes <= parquet_file_mtimes(tmp_path).items()


def test_root_path_can_contain_glob_characters(spark, tmp_path):
    root = tmp_path / "release [1] {a,b}"
    table = (
        Outputs(spark, root, PartitionLayout.BY_FLOW)
        .raw("hs92")
        .write(make_trade_df(spark, ROWS))
    )
    table.write(make_trade_df(spark, NEW_1991), [1991])
    assert row_multiset(table.read([1991])) == row_multiset(NEW_1991)
    assert (
        row_multiset(table.read())
        == row_multiset(Inputs(spark, root).raw("hs92"))
        == row_multiset(WITH_NEW_1991)
    )


def test_year_overwrite_with_empty_input_deletes_rows(spark, outputs):
    table = (
        outputs.raw("hs92")
        .write(make_trade_df(spark, ROWS))
        .write(make_trade_df(spark, []), [1991, 1992])
    )
    assert row_multiset(table.read()) == row_multiset(ROWS[:2])


def test_year_overwrite_uses_existing_partition_layout(spark, tmp_path):
    Outputs(spark, tmp_path, PartitionLayout.BY_YEAR).raw("hs92").write(
        make_trade_df(spark, ROWS)
    )
    table = (
        Outputs(spark, tmp_path)
        .raw("hs92")
        .write(make_trade_df(spark, NEW_1991), [1991])
    )
    assert row_multiset(table.read()) == row_multiset(WITH_NEW_1991)


def test_failed_year_overwrite_preserves_existing_data(spark, outputs):
    table = outputs.raw("hs92").write(make_trade_df(spark, ROWS))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(make_failing_df(make_trade_df(spark, NEW_1991)), [1991])
    assert row_multiset(table.read()) == row_multiset(ROWS)


def test_full_overwrite_ignores_dynamic_partition_overwrite_mode(
    spark, outputs, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = (
        outputs.raw("hs92")
        .write(make_trade_df(spark, ROWS))
        .write(make_trade_df(spark, NEW_1991))
    )
    assert row_multiset(table.read()) == row_multiset(NEW_1991)


def test_directory_with_external_files_is_not_overwritten(spark, worked, tmp_path):
    external_file = tmp_path / "countries" / "notes.txt"
    external_file.parent.mkdir()
    external_file.write_text("not ours")
    with pytest.raises(FileExistsError, match="no job here wrote"):
        Outputs(spark, tmp_path).dimension("countries").write(worked.countries())
    assert external_file.read_text() == "not ours"


def test_skewed_partition_is_split_across_tasks(spark, outputs, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    hot_key = [F.lit(value) for value in ROWS[0][:-1]]
    skewed_df = (
        spark.range(0, 100_000, 1, 8).select(*hot_key, "id").toDF(*schemas.TRADE.names)
    )
    table = outputs.raw("hs92").write(skewed_df)
    assert len(parquet_file_mtimes(table.location.path)) > 1
    assert table.read().count() == 100_000


def read_year_partition(table, year):
    return table.read_where(
        {"aggregate_level": [6], "trade_flow": ["export"], "year": [year]}
    )


def test_read_where_does_not_list_or_open_other_partitions(spark, tmp_path):
    table = Outputs(spark, tmp_path).raw("hs92").write(make_trade_df(spark, ROWS))
    partition_path = "aggregate_level=6/trade_flow=export/year=1990"
    for path in parquet_file_mtimes(tmp_path):
        if partition_path not in path:
            (tmp_path / path).write_text("corrupted on purpose")
    assert row_multiset(read_year_partition(table, 1990)) == row_multiset(ROWS[:2])
    assert [
        partition_path in path for path in read_year_partition(table, 1990).inputFiles()
    ] == [True]
    missing_year_df = read_year_partition(table, 1800)
    assert (missing_year_df.dtypes, missing_year_df.collect()) == (
        table.read().dtypes,
        [],
    )


@pytest.mark.parametrize(
    "layout", [PartitionLayout.BY_REPORTER, PartitionLayout.BY_YEAR]
)
def test_read_where_handles_special_characters_and_empty_strings(
    spark, tmp_path, layout
):
    rows = [*ROWS, (6, "export", 1990, "{a,*}", "bbb", "010111", 2.0)]
    table = (
        Outputs(spark, tmp_path, layout).raw("hs92").write(make_trade_df(spark, rows))
    )
    reporters = ["a/b =%", "", "{a,*}"]
    result_df = table.read_where({"reporter_iso": reporters})
    assert row_multiset(result_df) == row_multiset(
        row for row in rows if row[3] in reporters
    )


def test_stale_reporter_partitions_are_deleted_with_constant_job_count(spark, tmp_path):
    def count_overwrite_jobs(num_stale_reporters):
        stale_rows = [
            (6, "export", 1991, f"r{n}", "bbb", "010111", 1.0)
            for n in range(num_stale_reporters)
        ]
        table = Outputs(spark, tmp_path / str(num_stale_reporters)).raw("hs92")
        table.write(make_trade_df(spark, NEW_1991 + stale_rows))
        job_counts = [
            count_spark_jobs(
                spark, lambda: table.write(make_trade_df(spark, NEW_1991), [1991])
            )
            for _ in range(2)
        ]
        assert len(list(Path(table.location.path).rglob("reporter_iso=*"))) == 1
        assert row_multiset(table.read()) == row_multiset(NEW_1991)
        return job_counts

    first_run_jobs, rerun_jobs = count_overwrite_jobs(1)
    assert count_overwrite_jobs(25) == [first_run_jobs, rerun_jobs]
    assert rerun_jobs < first_run_jobs


def snapshots(spark, folder):
    return Outputs(spark, folder).snapshots("table", schemas.TRADE, *FILING_KEYS)


def append(stored, changes):
    return stored.unionByName(changes)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    snapshots(spark, tmp_path).write(make_trade_df(spark, ROWS))
    mtimes_before = parquet_file_mtimes(tmp_path)

    snapshots(spark, tmp_path).merge(make_trade_df(spark, ROWS[3:5]), append)

    table = snapshots(spark, tmp_path)
    assert row_multiset(table.read()) == row_multiset(ROWS + ROWS[3:5])
    assert mtimes_before.items() <= parquet_file_mtimes(tmp_path).items()
    assert (
        len(parquet_file_mtimes(tmp_path)) - len(mtimes_before)
        == len(table.superseded())
        == 2
    )


def test_merge_can_delete_all_rows_in_partition(spark, tmp_path):
    table = snapshots(spark, tmp_path)
    table.write(make_trade_df(spark, ROWS))
    table.merge(
        make_trade_df(spark, ROWS[:1]), lambda stored, changes: stored.subtract(changes)
    )
    assert row_multiset(table.read()) == row_multiset(ROWS[2:])


def test_merge_is_idempotent_for_replayed_batches(spark, tmp_path):
    for batch_id in (0, 0, 1, 1):
        snapshots(spark, tmp_path).merge(
            make_trade_df(spark, NEW_1991), append, batch_id
        )
    assert row_multiset(snapshots(spark, tmp_path).read()) == row_multiset(2 * NEW_1991)


def test_failed_merge_preserves_previous_snapshot(spark, tmp_path):
    table = snapshots(spark, tmp_path)
    table.write(make_trade_df(spark, ROWS))
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(
            make_trade_df(spark, NEW_1991),
            lambda stored, changes: make_failing_df(changes),
        )
    assert row_multiset(snapshots(spark, tmp_path).read()) == row_multiset(ROWS)


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert materialized_df.count() == 3
    assert all(path.startswith(checkpoint_uri) for path in materialized_df.inputFiles())


def session_without_checkpoints(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_falls_back_to_temp_directory_only_in_local_mode():
    assert shared_folder(session_without_checkpoints("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(session_without_checkpoints("yarn"))


def test_preferred_conf_respects_explicit_settings_and_is_reverted_on_exit(
    spark, setting
):
    preferred_conf = {
        "spark.sql.pivotMaxValues": "1",
        "spark.sql.limit.scaleUpFactor": "2",
    }
    setting("spark.sql.pivotMaxValues", "7")
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(preferring(spark, preferred_conf))
        second_stack.enter_context(preferring(spark, preferred_conf))
        first_stack.close()
        assert [spark.conf.get(key, None) for key in preferred_conf] == ["7", "2"]
    assert [spark.conf.get(key, None) for key in preferred_conf] == ["7", None]


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
