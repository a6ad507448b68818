"""Tests against a 21-row worked example with hand-computed results, and variations on it."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.helpers import row_multiset, make_df
from tests.samples import NAN, WORKED_EXAMPLE
from tradeloom import schemas
from tradeloom.operators import dimensions
from tradeloom.operators.consolidation import consolidate_records
from tradeloom.operators.conversion import convert, resolve_concordance
from tradeloom.operators.extraction import extract
from tradeloom.operators.netting import net_trade
from tradeloom.plans.harmonisation import harmonise
from tradeloom.plans.summary import summarise
from tradeloom.queries import derived
from tradeloom.schemas import CODE, VALUE
from tradeloom.sources.outputs import Outputs

CONSOLIDATED = [
    (4, "export", 1970, "chl", "arg", "0101", 11),
    (4, "export", 1970, "chl", "arg", "9999", 5),
    (4, "export", 1990, "arg", "chl", "0101", 3),
    (4, "export", 1990, "chl", "arg", "0101", 120),
    (4, "export", 1990, "chl", "bra", "7403", 0),
    (4, "export", 1990, "chl", "per", "0101", 2),
    (4, "export", 1990, "chl", "per", "9999", 7),
    (4, "import", 1990, "arg", "chl", "0102", 8),
    (4, "import", 1990, "chl", "arg", "0101", 30),
    (4, "import", 1990, "chl", "per", "7403", 25),
    (4, "re-export", 1990, "chl", "arg", "0101", 20),
    (4, "re-export", 1990, "chl", "bol", "7403", 15),
    (4, "re-import", 1990, "chl", "arg", "0101", 45),
]

FACTS = {
    "yrpc": [
        (1970, "chl", "arg", "0101", 11, 0),
        (1970, "chl", "arg", "9999", 5, 0),
        (1990, "arg", "chl", "0101", 3, 0),
        (1990, "arg", "chl", "0102", 0, 8),
        (1990, "chl", "arg", "0101", 100, 0),
        (1990, "chl", "per", "0101", 2, 0),
        (1990, "chl", "per", "7403", 0, 25),
        (1990, "chl", "per", "9999", 7, 0),
    ],
    "yrp": [
        (1970, "chl", "arg", 16, 0),
        (1990, "arg", "chl", 3, 8),
        (1990, "chl", "arg", 100, 0),
        (1990, "chl", "per", 9, 25),
    ],
    "yrc": [
        (1970, "chl", "0101", 11, 0),
        (1970, "chl", "9999", 5, 0),
        (1990, "arg", "0101", 3, 0),
        (1990, "arg", "0102", 0, 8),
        (1990, "chl", "0101", 102, 0),
        (1990, "chl", "7403", 0, 25),
        (1990, "chl", "9999", 7, 0),
    ],
    "yr": [(1970, "chl", 16, 0), (1990, "arg", 3, 8), (1990, "chl", 109, 25)],
    "yc": [
        (1970, "0101", 11, 0),
        (1970, "9999", 5, 0),
        (1990, "0101", 105, 0),
        (1990, "0102", 0, 8),
        (1990, "7403", 0, 25),
        (1990, "9999", 7, 0),
    ],
    "yr_groups": [
        (1970, "chl", "01", 11, 0),
        (1970, "chl", None, 5, 0),
        (1990, "arg", "01", 3, 8),
        (1990, "chl", "01", 102, 0),
        (1990, "chl", "74", 0, 25),
        (1990, "chl", None, 7, 0),
    ],
    "yr_communities": [
        (1970, "chl", "07", 11, 0),
        (1970, "chl", None, 5, 0),
        (1990, "arg", "07", 3, 0),
        (1990, "arg", None, 0, 8),
        (1990, "chl", "02", 0, 25),
        (1990, "chl", "07", 102, 0),
        (1990, "chl", None, 7, 0),
    ],
}

DIMENSIONS = {
    "commodities": [
        ("0101", "Live equines", "01", "Live animals"),
        ("0102", "Live bovines", "01", "Live animals"),
        ("7403", "Refined copper", "74", None),
    ],
    "communities": [
        ("0101", "07", "Animals", "red"),
        ("0102", None, None, "green"),
        ("7403", "02", "Metals", "blue"),
    ],
    "commodities_shortnames": [
        ("0101", "Live equines", "Horses"),
        ("0102", "Live bovines", None),
        ("7403", "Refined copper", "Copper"),
    ],
    "countries": WORKED_EXAMPLE["countries"],
}

COLOURS = ("red", "green", "blue")


@pytest.fixture(scope="module")
def release(spark, worked, tmp_path_factory):
    outputs = Outputs(spark, tmp_path_factory.mktemp("release"))
    harmonise(worked, outputs)
    summarise(worked, outputs, COLOURS)
    return outputs


def test_concordance_selects_smallest_non_null_target(worked):
    sitc1_to_sitc2 = resolve_concordance(worked.correlation(), "sitc1", "sitc2")
    sitc2_to_hs92 = resolve_concordance(worked.correlation(), "sitc2", "hs92")
    assert dict(sitc1_to_sitc2.collect()) == {
        "00111": "00111",
        "00119": "00111",
        "68212": "68212",
        "93100": "93100",
    }
    assert dict(sitc2_to_hs92.collect()) == {
        "00111": "010111",
        "00112": "010290",
        "68212": "740311",
        "93100": None,
    }


def test_consolidated_table_matches_with_and_without_staging(release, worked):
    assert row_multiset(release.consolidated_trade().read()) == row_multiset(
        CONSOLIDATED
    )
    assert row_multiset(derived.consolidated(worked)) == row_multiset(CONSOLIDATED)


@pytest.mark.parametrize("name", FACTS)
def test_fact_tables(release, name):
    assert row_multiset(release.fact(name).read()) == row_multiset(FACTS[name])


@pytest.mark.parametrize("name", DIMENSIONS)
def test_dimension_tables(release, name):
    assert row_multiset(release.dimension(name).read()) == row_multiset(
        DIMENSIONS[name]
    )


@pytest.mark.parametrize(
    "folder",
    [
        "six_digit_trade/source=sitc1/aggregate_level=6/trade_flow=export/year=1970/reporter_iso=*",
        "staged_hs92/aggregate_level=4/trade_flow=re-import/year=1990/reporter_iso=chl",
        "consolidated_trade/aggregate_level=4/trade_flow=export/year=1990/reporter_iso=chl",
        *(f"{name}/year=1990/reporter_iso=chl" for name in ("yrpc", "yrp", "yrc")),
        *(f"{name}/year=1990" for name in ("yr", "yc", "yr_groups", "yr_communities")),
        *DIMENSIONS,
    ],
)
def test_default_layout_writes_one_file_per_small_partition(release, folder):
    assert len(release.root.glob(f"{folder}/*.parquet")) == 1


@pytest.mark.parametrize(("match_nulls", "code"), [(True, "270900"), (False, "999999")])
def test_unmapped_codes_match_null_key_only_when_enabled(
    spark, worked, match_nulls, code
):
    rows = [*WORKED_EXAMPLE["product_correlation"], (None, None, "270900")]
    detail_df = extract(worked.raw("sitc1"), "sitc1", [1970])
    converted_df = convert(
        detail_df, make_df(spark, rows, schemas.CORRELATION), "sitc1", match_nulls
    )
    assert dict(converted_df.select(CODE, VALUE).collect()) == {"010111": 11, code: 5}


def test_null_converted_code_raises(worked):
    detail_df = extract(worked.raw("sitc1"), "sitc1")
    with pytest.raises(
        SparkRuntimeException, match="sitc1 code 55555 has no HS92 code"
    ):
        convert(detail_df, worked.correlation(), "sitc1", catch_all=None).collect()


def test_unknown_source_raises(worked):
    with pytest.raises(ValueError, match="unknown source 'sitc3'"):
        extract(worked.raw("sitc1"), "sitc3")


def test_nan_is_treated_as_null(worked):
    records = {
        source: raw_df.fillna({VALUE: NAN})
        for source, raw_df in worked.records().items()
    }
    assert row_multiset(
        consolidate_records(records, worked.correlation())
    ) == row_multiset(CONSOLIDATED)


def test_decimal_type_is_preserved(worked):
    decimal_value = F.col(VALUE).cast("decimal(18,2)")
    records = {
        source: raw_df.withColumn(VALUE, decimal_value)
        for source, raw_df in worked.records().items()
    }
    yrpc = net_trade(consolidate_records(records, worked.correlation()))
    assert all(
        isinstance(yrpc.schema[name].dataType, DecimalType) for name in schemas.MEASURES
    )
    assert row_multiset(yrpc) == row_multiset(FACTS["yrpc"])


def test_net_equals_gross_without_reflows(release):
    gross_df = (
        release.consolidated_trade().read().where("trade_flow IN ('export', 'import')")
    )
    assert (1990, "chl", "arg", "0101", 120, 30) in row_multiset(net_trade(gross_df))


def test_too_few_colours_raises(worked):
    headings_df = dimensions.headings(worked.product_codes())
    with pytest.raises(ValueError, match="more communities than"):
        dimensions.communities(headings_df, worked.product_names(), COLOURS[:2])


def test_colours_follow_custom_sort_column(worked):
    headings_df = dimensions.headings(worked.product_codes())
    sort_col = "commodity_fullname_english"
    communities_df = dimensions.communities(
        headings_df, worked.product_names(), COLOURS, sort_col
    )
    expected = {"0102": "red", "0101": "green", "7403": "blue"}
    assert dict(communities_df.select(CODE, "community_color").collect()) == expected
