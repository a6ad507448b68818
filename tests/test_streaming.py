"""Check that streaming results match batch results as files arrive, across restarts and replays."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_same_table,
    row_multiset,
    run_sql,
    write_parquet,
    write_inputs,
)
from tests.samples import WORKED_EXAMPLE, make_revision, generate_dirty_tables
from tradeloom.queries import streams
from tradeloom.queries.harmonisation import CONSOLIDATED_TRADE_SQL
from tradeloom.schemas import PARTITION_COLUMNS, TRADE_COLUMNS, VALUE
from tradeloom.sources.inputs import INPUT_SCHEMAS, Inputs
from tradeloom.sources.journal import Journal
from tradeloom.sources.outputs import PartitionLayout, Outputs
from tradeloom.streaming import feed, trade

RAW = ("trade_hs92", "trade_sitc1", "trade_sitc2")
FEED = ("trade_revisions",)
RECORD = ("hs92", 6, "export", 1990, "arg", "chl", "010111")

JOBS = {
    "consolidated": (trade.consolidated_trade, RAW, CONSOLIDATED_TRADE_SQL),
    "totals": (trade.revised_totals, FEED, streams.REVISED_TOTALS_SQL),
    "latest": (feed.latest_revisions, FEED, streams.LATEST_REVISIONS_SQL),
    "activity": (feed.revision_activity, FEED, streams.REVISION_ACTIVITY_SQL),
    "sessions": (feed.filing_sessions, FEED, streams.FILING_SESSIONS_SQL),
}


class StreamingHarness:
    """Test harness that writes input files and restarts the streaming job for each run."""

    def __init__(
        self, spark, root, job, streamed_tables, tables, layout=PartitionLayout.BY_YEAR
    ):
        self.spark = spark
        self.root = root
        self.job = job
        self.layout = layout
        for name, schema in INPUT_SCHEMAS.items():
            if name in streamed_tables:
                (root / "in" / name).mkdir(parents=True)
            else:
                write_parquet(
                    root / "in" / f"{name}.parquet", tables.get(name, []), schema
                )

    def deliver(self, name, rows):
        folder = self.root / "in" / name
        path = folder / f"{len(list(folder.iterdir()))}.parquet"
        write_parquet(path, rows, INPUT_SCHEMAS[name])
        return path

    def live(self, **options):
        outputs = Outputs(self.spark, self.root / "out", self.layout)
        return self.job(Inputs(self.spark, self.root / "in"), outputs, **options)

    def catch_up(self, **options):
        return self.live(**options).catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, name
):
    job, streamed_tables, sql = JOBS[name]
    tables = generate_dirty_tables()
    harness = StreamingHarness(spark, tmp_path, job, streamed_tables, tables)
    journal_folder = Path(harness.live().table.location.path) / "_journal"
    original_record = Journal.record

    def run_with_failure(after_commit):
        def record_with_failure(journal, state):
            is_output_journal = Path(journal.folder.path) == journal_folder
            if after_commit or not is_output_journal:
                original_record(journal, state)
            if is_output_journal:
                raise InterruptedError("made-up stop")

        with monkeypatch.context() as patch:
            patch.setattr(Journal, "record", record_with_failure)
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                harness.catch_up()

    delivered_rows = {**tables, **{table: [] for table in streamed_tables}}
    for batch_index, after_commit in enumerate([False, True]):
        for table in streamed_tables:
            harness.deliver(table, tables[table][batch_index::2])
            delivered_rows[table] += tables[table][batch_index::2]
        run_with_failure(after_commit)
        expected = run_sql(
            write_inputs(tmp_path / f"arrived{batch_index}", delivered_rows), sql
        )
        assert_same_table(harness.catch_up().select(*expected.columns), expected)


def test_late_negative_value_changes_selected_source(spark, tmp_path):
    harness = StreamingHarness(
        spark,
        tmp_path,
        trade.consolidated_trade,
        RAW,
        WORKED_EXAMPLE,
        PartitionLayout.BY_REPORTER,
    )
    harness.deliver("trade_hs92", [(*RECORD[1:], 100.0)])
    harness.deliver("trade_sitc2", [(5, *RECORD[2:-1], "00111", 70.0)])
    assert harness.catch_up().select(VALUE).collect() == [(100,)]

    backdated_file = harness.deliver("trade_hs92", [(*RECORD[1:], -60.0)])
    os.utime(backdated_file, (1e9, 1e9))
    assert harness.catch_up().select(VALUE, "hs92_usd").collect() == [(70, 40)]


def test_ingests_filings_from_partitioned_directories(
    spark, worked, worked_folder, tmp_path
):
    harness = StreamingHarness(
        spark, tmp_path, trade.consolidated_trade, RAW, WORKED_EXAMPLE
    )
    for year in (1990, 1970):
        for source, raw_df in worked.records().items():
            writer = raw_df.where(f"year = {year}").write.partitionBy(
                *PARTITION_COLUMNS
            )
            writer.parquet(f"{tmp_path}/in/trade_{source}", mode="append")
        result_df = harness.catch_up()
    assert_same_table(
        result_df.select(*TRADE_COLUMNS), run_sql(worked_folder, CONSOLIDATED_TRADE_SQL)
    )


def test_fully_withdrawn_reporter_stays_deleted_after_stale_revision(spark, tmp_path):
    harness = StreamingHarness(
        spark,
        tmp_path,
        trade.revised_totals,
        FEED,
        WORKED_EXAMPLE,
        PartitionLayout.BY_REPORTER,
    )
    unaffected_rows = [(1970, "chl", 16, 0), (1990, "chl", 109, 25)]
    assert row_multiset(harness.catch_up()) == row_multiset(
        [*unaffected_rows, (1990, "arg", 3, 8)]
    )

    import_key = ("sitc2", 5, "import", 1990, "arg", "chl", "00112")
    harness.deliver(
        *FEED,
        [
            make_revision(2, RECORD, None, 9, True),
            make_revision(3, import_key, None, 9, True),
        ],
    )
    harness.deliver(*FEED, [make_revision(1, RECORD, 500.0, minute=0, delay=9000)])
    assert row_multiset(harness.catch_up(files_per_batch=1)) == row_multiset(
        unaffected_rows
    )


def test_revision_reads_only_affected_reporter_partitions(spark, worked, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, trade.revised_totals, (*RAW, *FEED), WORKED_EXAMPLE
    )
    for source, raw_df in worked.records().items():
        raw_df.write.partitionBy(*PARTITION_COLUMNS).parquet(
            f"{tmp_path}/in/trade_{source}", "append"
        )
    stream = harness.live()
    for path in tmp_path.glob("in/**/reporter_iso=chl/*.parquet"):
        path.write_text("corrupted on purpose")
    harness.deliver(*FEED, [make_revision(1, RECORD, 500.0, 0)])
    assert (1990, "arg", 500, 8) in row_multiset(stream.catch_up())


def test_new_file_with_missing_column_fails_micro_batch(spark, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, trade.consolidated_trade, RAW, WORKED_EXAMPLE
    )
    stream = harness.live()
    schema_without_value = INPUT_SCHEMAS["trade_hs92"][:-1]
    write_parquet(
        tmp_path / "in/trade_hs92/0.parquet", [RECORD[1:]], schema_without_value
    )
    with pytest.raises(StreamingQueryException, match="lacks a column"):
        stream.catch_up()


def test_late_revision_merges_two_sessions(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, feed.filing_sessions, FEED, {})
    harness.deliver(
        *FEED,
        [make_revision(minute, RECORD, 1.0, minute) for minute in (0, 30, 90, 121)],
    )
    assert row_multiset(harness.catch_up().select("revision_count")) == {
        (2,): 1,
        (1,): 2,
    }

    harness.deliver(
        *FEED,
        [
            make_revision(60, RECORD, 1.0, 60, delay=50_000),
            make_revision(0, RECORD, 1.0, 0),
        ],
    )
    assert row_multiset(harness.catch_up().select("revision_count")) == {
        (4,): 1,
        (1,): 1,
    }


def test_activity_dates_use_utc_regardless_of_session_time_zone(
    spark, tmp_path, setting
):
    setting("spark.sql.session.timeZone", "America/Santiago")
    harness = StreamingHarness(spark, tmp_path, feed.revision_activity, FEED, {})
    on_time_revision = make_revision(1, RECORD, 1.0, minute=0, delay=60)
    harness.deliver(
        *FEED,
        [
            on_time_revision,
            make_revision(2, RECORD, 1.0, minute=-1, withdrawn=True, delay=61),
        ],
    )
    assert row_multiset(harness.catch_up()) == row_multiset(
        [
            (date(2022, 1, 1), "hs92", 1990, 1, 0, 0),
            (date(2021, 12, 31), "hs92", 1990, 1, 1, 1),
        ]
    )
