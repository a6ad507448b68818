"""Top partners, top products and trade concentration by country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.frames import join_null_safe
from tradeloom.operators.netting import DIRECTIONS
from tradeloom.schemas import CODE, EXPORTS, FILING_KEYS, IMPORTS, MEASURES, VALUE


def top_partners(yrp: DataFrame, countries_df: DataFrame, n: int = 5) -> DataFrame:
    """Return each country's top `n` export destinations and import origins per year."""
    keys = [*FILING_KEYS, "partner_iso"]
    direction_cols = [
        F.col(measure).alias(direction) for direction, measure in DIRECTIONS.items()
    ]
    unpivoted_df = yrp.unpivot(keys, direction_cols, "direction", VALUE)
    names_df = countries_df.select("country_iso", "country_name").toDF(
        "partner_iso", "partner_name"
    )
    return (
        _top_n_per_group(
            unpivoted_df, [*FILING_KEYS, "direction"], "partner_iso", VALUE, n
        )
        .join(names_df, "partner_iso", "left")
        .select(
            *FILING_KEYS,
            "direction",
            "rank",
            "partner_iso",
            "partner_name",
            VALUE,
            "share"
        )
    )


def top_export_products(
    yrc: DataFrame, short_names_df: DataFrame, communities_df: DataFrame, n: int = 10
) -> DataFrame:
    """Return each country's top `n` export headings per year, with chart labels and colours."""
    label_cols = ("commodity_shortname_english", "community_name", "community_color")
    return (
        _top_n_per_group(yrc, FILING_KEYS, CODE, EXPORTS, n)
        .join(short_names_df, CODE, "left")
        .join(communities_df, CODE, "left")
        .select(*FILING_KEYS, "rank", CODE, *label_cols, EXPORTS, "share")
    )


def _top_n_per_group(
    df: DataFrame, keys: Sequence[str], item_col: str, value_col: str, n: int
) -> DataFrame:
    """Add `rank` and `share` among the positive values of each group, and keep the top `n` rows.

    Totals are aggregated separately from the ranking. This lets each task shuffle only its local
    top `n` rows per group, so no task has to gather an entire group.
    """
    positive_df = df.where(F.col(value_col) > 0)
    totals_df = positive_df.groupBy(*keys).agg(F.sum(value_col).alias("total"))
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc(value_col), F.asc_nulls_last(item_col)
    )
    ranked_df = positive_df.withColumn("rank", F.row_number().over(rank_window))
    # A plain join would add a null filter to one side, stopping Spark from reusing the shared input.
    top_n_df = join_null_safe(
        ranked_df.where(F.col("rank") <= n), totals_df, keys, "inner"
    )
    return top_n_df.withColumn("share", F.col(value_col) / F.col("total"))


def import_concentration(yrpc: DataFrame) -> DataFrame:
    """Compute the supplier Herfindahl index and top supplier per country, year and heading."""
    imports = F.col(IMPORTS)
    return (
        yrpc.where(imports > 0)
        .groupBy(*FILING_KEYS, CODE)
        .agg(
            F.sum(imports).alias(IMPORTS),
            F.count("*").alias("supplier_count"),
            (F.sum(imports * imports) / F.sum(imports) ** 2).alias("concentration"),
            F.min_by("partner_iso", F.struct(-imports, "partner_iso")).alias(
                "top_partner_iso"
            ),
            (F.max(imports) / F.sum(imports)).alias("top_share"),
        )
    )


def country_profiles(
    yr: DataFrame, yrp: DataFrame, yrc: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Enrich `yr` with each country's name, export rank, and top partners and headings.

    Countries with equal exports share a rank. The top partner or heading has the largest positive
    value, with ties broken by the smallest code, and is null if no value is positive.
    """

    def get_top_items(
        fact_df: DataFrame, item_col: str, output_cols: tuple[str, str]
    ) -> DataFrame:
        top_item_exprs = [
            F.min_by(
                item_col,
                F.when(F.col(measure) > 0, F.struct(-F.col(measure), item_col)),
            ).alias(name)
            for measure, name in zip(MEASURES, output_cols)
        ]
        return (
            fact_df.dropna(subset=item_col).groupBy(*FILING_KEYS).agg(*top_item_exprs)
        )

    partner_cols = ("top_destination_iso", "top_origin_iso")
    code_cols = ("top_export_code", "top_import_code")
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc(EXPORTS)))
    names_df = countries_df.select(
        F.col("country_iso").alias("reporter_iso"), "country_name"
    )
    return (
        yr.withColumn("export_rank", rank)
        .join(names_df, "reporter_iso", "left")
        .join(
            get_top_items(yrp, "partner_iso", partner_cols), list(FILING_KEYS), "left"
        )
        .join(get_top_items(yrc, CODE, code_cols), list(FILING_KEYS), "left")
        .select(
            *FILING_KEYS,
            "country_name",
            *MEASURES,
            "export_rank",
            *partner_cols,
            *code_cols
        )
    )
