"""Tests for reading inputs in different formats and layouts, and for schema validation."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, make_df, write_parquet
from tests.samples import WORKED_EXAMPLE
from tradeloom import schemas
from tradeloom.schemas import CODE, PARTITION_COLUMNS, VALUE
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.locations import Location, parse_partition_values
from tradeloom.sources.reading import SchemaError


def test_partitioned_table_matches_single_file(spark, worked, tmp_path):
    worked.raw("hs92").write.partitionBy(*PARTITION_COLUMNS).parquet(
        f"{tmp_path}/trade_hs92"
    )
    partitioned_df = Inputs(spark, tmp_path).raw("hs92")
    assert partitioned_df.dtypes == worked.raw("hs92").dtypes
    assert row_multiset(partitioned_df) == row_multiset(WORKED_EXAMPLE["trade_hs92"])


def test_codes_in_partition_paths_keep_leading_zeros(spark, worked, tmp_path):
    worked.raw("hs92").write.partitionBy(CODE).parquet(f"{tmp_path}/trade_hs92")
    assert row_multiset(Inputs(spark, tmp_path).raw("hs92")) == row_multiset(
        WORKED_EXAMPLE["trade_hs92"]
    )


@pytest.mark.parametrize("kind", ["bigint", "float", "decimal(18,2)"])
def test_accepts_other_numeric_types_and_extra_columns(spark, worked, tmp_path, kind):
    overrides = {
        VALUE: F.col(VALUE).cast(kind),
        "year": F.col("year").cast("long"),
        "kg": F.lit(1),
    }
    worked.raw("hs92").withColumns(overrides).write.parquet(
        f"{tmp_path}/trade_hs92.parquet"
    )
    result_df = Inputs(spark, tmp_path).raw("hs92")
    assert result_df.dtypes == worked.raw("hs92").dtypes
    assert row_multiset(result_df) == row_multiset(WORKED_EXAMPLE["trade_hs92"])


def test_casts_numeric_community_ids_to_string(spark, tmp_path):
    schema = "hs string, product_name string, group_id int, group_name string"
    names_df = make_df(spark, [("0101", "Horses", 7, "Animals")], schema)
    names_df.write.parquet(f"{tmp_path}/hs_product_names")
    assert Inputs(spark, tmp_path).product_names().first().group_id == "7"


def test_reads_csv_lookup_by_column_name(spark, tmp_path):
    csv_text = (
        'code,remark,description,classification\n0101,x,"Horses, ""live""\nor not",H0\n'
    )
    (tmp_path / "product_codes.csv").write_text(csv_text)
    result_rows = Inputs(spark, tmp_path).product_codes().collect()
    assert result_rows == [("H0", "0101", 'Horses, "live"\nor not')]


def test_reads_orc_lookup(spark, worked, tmp_path):
    worked.countries().write.orc(f"{tmp_path}/countries.orc")
    assert row_multiset(Inputs(spark, tmp_path).countries()) == row_multiset(
        WORKED_EXAMPLE["countries"]
    )


def test_rejects_missing_column(spark, worked, tmp_path):
    worked.raw("hs92").drop(VALUE).write.partitionBy("year").parquet(
        f"{tmp_path}/trade_hs92"
    )
    with pytest.raises(SchemaError, match="lacks the columns trade_value_usd"):
        Inputs(spark, tmp_path).raw("hs92")


@pytest.mark.parametrize(
    ("column", "file_format"),
    [
        (VALUE, "parquet"),
        ("partner_iso", "parquet"),
        ("aggregate_level", "parquet"),
        (CODE, "orc"),
    ],
)
def test_rejects_missing_column_in_later_file(
    spark, worked, tmp_path, column, file_format
):
    df = worked.raw("hs92").drop("year")
    table_path = f"{tmp_path}/a [b] %/trade_hs92.{file_format}"
    df.write.save(f"{table_path}/year=1990", file_format)
    df.drop(column).write.save(f"{table_path}/year=1991", file_format)
    with pytest.raises(SchemaError, match=f"year=1991.* lacks the columns {column}"):
        Inputs(spark, tmp_path / "a [b] %").raw("hs92")


def test_rejects_missing_decimal_column_in_later_file(spark, worked, tmp_path):
    df = (
        worked.raw("hs92")
        .withColumn(VALUE, F.col(VALUE).cast("decimal(18,2)"))
        .drop("year")
    )
    df.write.parquet(f"{tmp_path}/trade_hs92/year=1990")
    df.drop(VALUE).write.parquet(f"{tmp_path}/trade_hs92/year=1991")
    with pytest.raises(SchemaError, match=VALUE):
        Inputs(spark, tmp_path).raw("hs92")


def test_nulls_and_extreme_values_are_not_treated_as_missing_column(spark, tmp_path):
    rows = [(6, "export", 1990, "aaa", None, None, value) for value in (None, -1e308)]
    for i, row in enumerate(rows):
        write_parquet(tmp_path / "trade_hs92" / f"{i}.parquet", [row], schemas.TRADE)
    assert row_multiset(Inputs(spark, tmp_path).raw("hs92")) == row_multiset(rows)


def test_rejects_mismatched_csv_headers(spark, tmp_path):
    table_path = tmp_path / "product_correlation.csv"
    table_path.mkdir()
    for name in "ab":
        (table_path / f"{name}.csv").write_text(
            "sitc1,sitc2,hs92\n00111,00112,010111\n"
        )
    assert row_multiset(Inputs(spark, tmp_path).correlation()) == {
        ("00111", "00112", "010111"): 2
    }

    (table_path / "c.csv").write_text("hs92,sitc2,sitc1\n740311,68212,68211\n")
    with pytest.raises(SchemaError, match="differ in their headers"):
        Inputs(spark, tmp_path).correlation()


def test_raw_csv_file_is_split_across_partitions(spark, worked, tmp_path, setting):
    worked.raw("hs92").write.csv(f"{tmp_path}/trade_hs92.csv", header=True)
    setting("spark.sql.files.maxPartitionBytes", "200")
    df = Inputs(spark, tmp_path).raw("hs92")
    assert df.select(F.spark_partition_id()).distinct().count() > 1
    assert row_multiset(df) == row_multiset(WORKED_EXAMPLE["trade_hs92"])


def test_rejects_codes_stored_as_integers(spark, worked, tmp_path):
    int_codes_df = worked.raw("hs92").withColumn(CODE, F.col(CODE).cast("int"))
    int_codes_df.write.parquet(f"{tmp_path}/trade_hs92")
    with pytest.raises(SchemaError, match="holds commodity_code as int"):
        Inputs(spark, tmp_path).raw("hs92")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table countries"):
        Inputs(spark, tmp_path).countries()


def test_empty_directory_returns_no_rows_with_full_schema(spark, tmp_path):
    (tmp_path / "trade_hs92").mkdir()
    raw_df = Inputs(spark, tmp_path).raw("hs92")
    assert (raw_df.columns, raw_df.count()) == (schemas.TRADE.names, 0)


def test_partition_values_are_unescaped():
    path = (
        "year=1990/reporter_iso=a%2Fb%3D/flow=__HIVE_DEFAULT_PARTITION__/part-0.parquet"
    )
    assert parse_partition_values(path) == {
        "year": "1990",
        "reporter_iso": "a/b=",
        "flow": "",
    }


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path)) / "note.json"
    location.create_text("zürst")
    with pytest.raises(FileExistsError):
        location.create_text("second")
    assert location.read_text() == "zürst"
