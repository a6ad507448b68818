"""Trade dynamics: growth rates, growth margins and survival of export relationships."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.series import consecutive_run_id, value_at_year_offset
from tradeloom.operators.totals import filings
from tradeloom.schemas import CELL_KEYS, CODE, EXPORTS, FILING_KEYS, IMPORTS, LINK_KEYS


def balance_and_growth(yrpc: DataFrame) -> DataFrame:
    """Compute each row's trade balance and annualised growth (null without base-year trade)."""

    def compute_growth(measure: str, years: int) -> Column:
        return (
            F.try_divide(measure, value_at_year_offset(measure, LINK_KEYS, -years))
            ** (1 / years)
            - 1
        )

    return yrpc.select(
        *CELL_KEYS,
        (F.col(EXPORTS) - F.col(IMPORTS)).alias("balance_usd"),
        compute_growth(EXPORTS, 1).alias("export_growth"),
        compute_growth(IMPORTS, 1).alias("import_growth"),
        compute_growth(EXPORTS, 5).alias("export_growth_5y"),
    )


def export_growth_margins(yrpc: DataFrame) -> DataFrame:
    """Decompose each country's year-over-year change in exports into five margins.

    Each link (reporter, partner, product) is continuing, new or lost. A new or lost link counts as
    a market change if the country exports the product in both years, and a product change otherwise.
    """
    # Add each export to its own year and subtract it from the next, so sums give yearly deltas.
    sign = F.col("sign")
    signed_exports_df = (
        yrpc.where(F.col(EXPORTS) > 0)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn("year", F.col("year") + (sign < 0).cast("int"))
        .repartition(*FILING_KEYS, CODE)
    )
    links_df = signed_exports_df.groupBy(*CELL_KEYS).agg(
        F.bool_or(sign > 0).alias("now"),
        F.bool_or(sign < 0).alias("before"),
        F.sum(sign * F.col(EXPORTS)).alias("change_usd"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("link_count", "change_usd")]
    by_product = links_df.withColumn("link_count", F.lit(1)).groupBy(
        *FILING_KEYS, CODE, "now", "before"
    )

    def exists_in_both_years(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        return F.bool_or("now").over(window) & F.bool_or("before").over(window)

    change_type = F.when(F.col("now"), "new_").otherwise("lost_")
    scope = F.when(exists_in_both_years(*FILING_KEYS, CODE), "market").otherwise(
        "product"
    )
    margin = F.when(F.col("now") & F.col("before"), "continuing").otherwise(
        F.concat(change_type, scope)
    )
    return (
        by_product.agg(*sum_exprs)
        .withColumn("margin", margin)
        .groupBy(*FILING_KEYS, "margin", "now", "before")
        .agg(*sum_exprs)
        .withColumn("comparable", exists_in_both_years(*FILING_KEYS))
        .where("comparable")
        .select(*FILING_KEYS, "margin", "link_count", "change_usd")
    )


def export_spell_survival(yrpc: DataFrame) -> DataFrame:
    """Compute each country's Kaplan-Meier curve over spells of consecutive export years per link.

    A spell has `ended` only if the country reported the next year; otherwise it is `censored`.
    """
    spells_df = (
        yrpc.where(F.col(EXPORTS) > 0)
        .withColumn("spell", consecutive_run_id(LINK_KEYS))
        .groupBy(*LINK_KEYS, "spell")
        .agg(
            (F.max("year") + 1).alias("year"),
            F.count("*").cast("int").alias("duration"),
        )
    )
    spell_count = F.col("count")
    reported_next_year = F.col("filed").isNotNull()
    duration_counts_df = (
        spells_df.groupBy(*FILING_KEYS, "duration")
        .count()
        .join(filings(yrpc).withColumn("filed", F.lit(True)), list(FILING_KEYS), "left")
        .groupBy("reporter_iso", "duration")
        .agg(
            F.sum(F.when(reported_next_year, spell_count).otherwise(0)).alias("ended"),
            F.sum(F.when(reported_next_year, 0).otherwise(spell_count)).alias(
                "censored"
            ),
        )
    )
    duration_window = Window.partitionBy("reporter_iso").orderBy("duration")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(at_risk_window)
    return duration_counts_df.select(
        "reporter_iso", "duration", at_risk.alias("at_risk"), "ended", "censored"
    ).withColumn(
        "survival",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(duration_window),
    )
