"""Tests for the command-line interface."""

import pytest

from tests.helpers import row_multiset, write_inputs
from tests.samples import WORKED_EXAMPLE, make_revision
from tradeloom.cli import main
from tradeloom.queries.catalog import QUERIES
from tradeloom.sources.outputs import Outputs


def test_rebuild_and_append_print_published_table_stats(
    spark, worked_folder, tmp_path, capsys
):
    assert main(["rebuild", worked_folder, str(tmp_path), "--years", "1962-1989"]) == 0
    assert "|consolidated_trade    |2        |16.0" in capsys.readouterr().out
    assert (tmp_path / "yrpc/year=1970/reporter_iso=chl").is_dir()
    assert Outputs(spark, tmp_path).fact("yr").read().collect() == [
        (1970, "chl", 16, 0)
    ]

    assert main(["append-year", worked_folder, str(tmp_path), "1990"]) == 0
    assert capsys.readouterr().out.count("112.0|") == 7


def test_resume_prints_completed_years(spark, worked_folder, tmp_path, capsys):
    for _ in range(2):
        main(
            [
                "resume",
                worked_folder,
                str(tmp_path),
                "--years",
                "1990",
                "--layout",
                "year",
            ]
        )
    assert capsys.readouterr().out == "finished: 1990\nfinished: nothing\n"
    assert (tmp_path / "consolidated_trade/year=1990").is_dir()


def test_stream_stops_after_processing_available_data(spark, untidy_folder, tmp_path):
    assert main(["stream", untidy_folder, str(tmp_path), "revision-activity"]) == 0
    assert list(tmp_path.glob("live/revision_activity/snapshot=*/year=2019"))


def test_query_writes_result_to_new_directory(spark, worked_folder, tmp_path):
    assert main(["query", worked_folder, f"{tmp_path}/result", "unmapped_trade"]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


def test_analyses_read_refreshed_release_instead_of_raw_tables(spark, tmp_path):
    revision = make_revision(
        1, ("hs92", 6, "export", 1990, "arg", "chl", "010111"), 500.0, 0
    )
    raw_dir = write_inputs(
        tmp_path / "raw", {**WORKED_EXAMPLE, "trade_revisions": [revision]}
    )
    root = f"{tmp_path}/release"
    assert (
        main(["rebuild", raw_dir, root, "--layout", "year"])
        == main(["refresh", raw_dir, root])
        == 0
    )

    assert main(["query", root, f"{tmp_path}/result", "top_partners"]) == 0
    result_df = spark.read.parquet(f"{tmp_path}/result").where("reporter_iso = 'arg'")
    values = dict(result_df.select("direction", "trade_value_usd").collect())
    assert values == {"export": 500, "import": 8}

    for name in ("top_export_products", "labelled_product_trade", "series_outliers"):
        files = QUERIES[name](spark, root).inputFiles()
        assert files and all(root in path for path in files)

    assert main(["manifest", root]) == 0
    manifest_df = Outputs(spark, root).manifest().read().where("table_name = 'yrpc'")
    assert row_multiset(manifest_df.select("year", "reporter_iso")) == row_multiset(
        [(1970, None), (1990, None)]
    )


def test_year_ranges_are_configurable_per_source(spark, worked_folder, tmp_path):
    year_args = [
        "--sitc1-years",
        "1962",
        "--sitc2-years",
        "1970-1975",
        "--hs92-years",
        "2000-2020",
    ]
    assert (
        main(["harmonise", worked_folder, str(tmp_path), *year_args, "--strict-nulls"])
        == 0
    )
    outputs = Outputs(spark, tmp_path)
    assert outputs.consolidated_trade().read().collect() == [
        (4, "export", 1970, "chl", "arg", "0101", 999)
    ]
    assert not outputs.source_rules().read().match_nulls


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["rebuild", f"{tmp_path}/nowhere", f"{tmp_path}/out"]) == 1
    assert "holds no table trade_hs92" in capsys.readouterr().err


@pytest.mark.parametrize("years", ["2020-1962", "recent", "-1990"])
def test_malformed_year_range_is_rejected(years):
    with pytest.raises(SystemExit):
        main(["rebuild", "in", "out", f"--years={years}"])
