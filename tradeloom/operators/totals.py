"""Aggregate net trade to the grain of each fact table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.values import total, turnover
from tradeloom.operators.frames import union_with_label
from tradeloom.schemas import CODE, FACT_KEYS, FILING_KEYS, MEASURES
from tradeloom.sources.scratch import materialize

_CODE_COLUMNS = (CODE, "group_code", "community_code")


def measure_sums() -> list[Column]:
    """Return sum expressions for exports and imports that keep the original column names."""
    return [total(measure).alias(measure) for measure in MEASURES]


def fact_totals(facts: DataFrame, name: str) -> DataFrame:
    """Aggregate a fact table to the grain of a coarser one, such as `yrp` or `yc`."""
    return facts.groupBy(*FACT_KEYS[name]).agg(*measure_sums())


def lookup_totals(facts: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    """Aggregate facts to `yr_groups` or `yr_communities` by each heading's dimension attribute.

    Headings missing from the dimension form a null group, so that no trade is lost.
    """
    attribute = FACT_KEYS[name][-1]
    return fact_totals(
        facts.join(dimension.select(CODE, attribute), CODE, "left"), name
    )


def label_headings(facts: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Denormalise facts by adding `turnover_usd` and each heading's dimension attributes."""
    enriched_df = facts.withColumn("turnover_usd", turnover())
    for dimension in dimensions:
        attributes = dimension.drop(CODE).columns
        enriched_df = enriched_df.join(dimension, CODE, "left").select(
            *enriched_df.columns, *attributes
        )
    return enriched_df


def filings(facts: DataFrame) -> DataFrame:
    """Return the distinct reporter and year pairs.

    The result is materialized so that Spark knows its size in time to plan a broadcast join.
    Otherwise it would already have shuffled the large side of the join.
    """
    return materialize(facts.select(*FILING_KEYS).distinct())


def union_facts(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Union fact tables in a common schema: code columns become `code`, missing keys are null."""
    keys = ("year", "reporter_iso", "partner_iso", "code")

    def align_schema(df: DataFrame) -> DataFrame:
        df = df.withColumnsRenamed(dict.fromkeys(_CODE_COLUMNS, "code"))
        missing_columns = {
            key: F.lit(None).cast("string") for key in keys if key not in df.columns
        }
        return df.withColumns(missing_columns).select(*keys, *MEASURES)

    return union_with_label(
        {name: align_schema(df) for name, df in facts.items()}, "table_name"
    )


def reconcile(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and totals per fact table and year. Totals must match within each year."""
    by_year = union_facts(facts).groupBy("table_name", "year")
    return by_year.agg(F.count("*").alias("row_count"), *measure_sums())
