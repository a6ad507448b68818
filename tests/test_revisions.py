"""Tests for revisions and revision history, including skewed record keys."""

import re
from datetime import timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    row_multiset,
    make_df,
    physical_plan,
    run_sql,
    write_inputs,
)
from tests.samples import NEW_YEAR, make_revision, generate_dirty_tables
from tradeloom.operators.revisions import (
    apply_revisions,
    latest_revisions,
    revision_history,
    revisions_as_of,
)
from tradeloom.queries.corrections import (
    EARLIER_RELEASE_SQL,
    REVISION_HISTORY_SQL,
    earlier_release,
)
from tradeloom.schemas import REVISIONS, SOURCED_TRADE, VALUE
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.scratch import materialize


def test_hot_key_uses_skew_join_when_broadcast_is_disabled(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    hot_key = ("hs92", 6, "export", 2019, "aaa", "bbb", "010111")
    skewed_df = spark.range(0, 100_000, 1, 8).select(
        *map(F.lit, hot_key), F.col("id").cast("double")
    )
    latest_df = latest_revisions(
        make_df(spark, [make_revision(1, hot_key, 5.0, 0)], REVISIONS)
    )

    merged_df = apply_revisions(
        materialize(skewed_df.toDF(*SOURCED_TRADE.names)), latest_df
    )

    assert [row[VALUE] for row in merged_df.collect()] == [5]
    assert "skew=true" in physical_plan(merged_df)


def test_latest_revisions_selects_by_timestamp_then_id_without_sorting(spark):
    offsets = [
        timedelta(days=-30_000),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(80_000),
    ]
    timestamps = [None, *[NEW_YEAR + offset for offset in offsets]]
    ids = [None, -(2**63), -1, 0, 2**63 - 1]
    ranked_versions = list(enumerate(product(timestamps, ids)))
    rows = [
        (
            id_,
            "hs92",
            6,
            "export",
            pair_index,
            "aaa",
            None,
            None,
            float(rank),
            False,
            timestamp,
            None,
        )
        for pair_index, pair in enumerate(pairwise(ranked_versions))
        for rank, (timestamp, id_) in (*pair, pair[0])
    ]
    latest_df = latest_revisions(make_df(spark, rows, REVISIONS))
    assert row_multiset(latest_df.select("year", VALUE)) == row_multiset(
        pairwise(range(len(ranked_versions)))
    )
    assert "Sort" not in physical_plan(latest_df)


@pytest.mark.parametrize("slices", [1, 16])
def test_history_versions_are_continuous_across_slices(spark, tmp_path, slices):
    hot_key = ("hs92", 6, "export", 2019, "aaa", None, None)
    hot_key_revisions = [
        make_revision(5000 - i, hot_key, 1.0, minute=i // 150) for i in range(400)
    ]
    revisions = (
        generate_dirty_tables()["trade_revisions"]
        + hot_key_revisions
        + hot_key_revisions[:20]
    )
    folder = write_inputs(tmp_path, {"trade_revisions": revisions})
    history_df = revision_history(Inputs(spark, folder).revisions(), slices)
    assert_same_table(history_df, run_sql(folder, REVISION_HISTORY_SQL))


@pytest.mark.parametrize("minutes", [-1, 1500, 10_000])
def test_revisions_as_of_returns_latest_revisions_at_timestamp(untidy, minutes):
    as_of = NEW_YEAR + timedelta(minutes=minutes)
    revisions_df = untidy.revisions()
    expected_df = latest_revisions(revisions_df.where(F.col("revised_at") <= as_of))
    result_df = revisions_as_of(revision_history(revisions_df), as_of)
    assert row_multiset(result_df.select("revision_id")) == row_multiset(
        expected_df.select("revision_id")
    )


def test_earlier_release_scales_shuffle_partitions_with_input_size(
    spark, untidy, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(
        "tradeloom.session._TASK_BYTES", untidy.correction_bytes() // 20
    )
    release_df = earlier_release(spark, untidy.folder.path)
    assert set(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE", plans[-1])
    ) == {"20"}
    assert_same_table(release_df, run_sql(untidy.folder.path, EARLIER_RELEASE_SQL))
