"""Recode trade to HS92 and roll it up the code hierarchy.

These joins use no broadcast hints. Spark broadcasts a concordance below its size threshold, as any
real one is, and otherwise shuffles and splits the skewed partitions.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import (
    CATCH_ALL,
    DETAIL_DIGITS,
    HEADING_DIGITS,
    SERIES_YEARS,
    SITC1,
    DEFAULT_RULES,
    SourceRules,
    classification,
)
from tradeloom.functions.codes import code_prefix, require_non_null
from tradeloom.functions.values import total
from tradeloom.operators.extraction import Records, extract
from tradeloom.operators.frames import union_with_label
from tradeloom.schemas import CODE, FLOW_CELL_KEYS, VALUE


def resolve_concordance(correlation: DataFrame, origin: str, target: str) -> DataFrame:
    """Map each `source_code` to its minimum `target_code`, so that a value is never split.

    Null is treated as a distinct source code. The target is null only if no row provides one.
    """
    by_code = correlation.groupBy(F.col(origin).alias("source_code"))
    return by_code.agg(F.min(target).alias("target_code"))


def resolve_hops(correlation: DataFrame) -> DataFrame:
    """Union the resolved concordances of all conversion hops."""
    concordances = {
        f"{origin}_to_{target}": resolve_concordance(correlation, origin, target)
        for origin, target in SITC1.hops
    }
    return union_with_label(concordances, "hop")


def map_to_hs92(
    df: DataFrame,
    correlation: DataFrame,
    source: str,
    match_nulls: bool = True,
    catch_all: str | None = CATCH_ALL,
) -> DataFrame:
    """Add the `hs92_code` that each SITC code maps to, and a `via_null_key` flag.

    Hops are resolved independently, so a code can map to a target that none of its own rows lists.
    With `match_nulls`, the join is null-safe: a code that is null or unmatched in an earlier hop
    takes the target of the null key. Unmapped codes fall back to `catch_all`; if there is no
    catch-all, they fail the job.
    """
    mapped_df = df.withColumns({"hs92_code": F.col(CODE), "via_null_key": F.lit(False)})
    code = F.col("hs92_code")
    join_key = F.col("source_code")
    join_condition = code.eqNullSafe(join_key) if match_nulls else code == join_key
    hop_updates = {
        "hs92_code": F.col("target_code"),
        "via_null_key": F.col("via_null_key") | code.isNull(),
    }
    for hop in classification(source).hops:
        joined_df = mapped_df.join(
            resolve_concordance(correlation, *hop), join_condition, "left"
        )
        mapped_df = joined_df.withColumns(hop_updates).drop(
            "source_code", "target_code"
        )
    error_msg = F.format_string(f"{source} code %s has no HS92 code", CODE)
    return mapped_df.withColumn(
        "hs92_code", require_non_null(F.coalesce(code, F.lit(catch_all)), error_msg)
    )


def recode(
    detail_df: DataFrame,
    correlation: DataFrame,
    source: str,
    match_nulls: bool = True,
    catch_all: str | None = CATCH_ALL,
) -> DataFrame:
    """Recode detail rows to HS92 without aggregating. Native HS92 rows are returned unchanged."""
    if not classification(source).hops:
        return detail_df
    mapped_df = map_to_hs92(detail_df, correlation, source, match_nulls, catch_all)
    recoded_columns = {
        "aggregate_level": F.lit(DETAIL_DIGITS),
        CODE: F.col("hs92_code"),
    }
    return mapped_df.withColumns(recoded_columns).drop("hs92_code", "via_null_key")


def recode_all(
    records: Records,
    correlation: DataFrame,
    years: Collection[int] = SERIES_YEARS,
    rules: SourceRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Extract each source's detail rows and recode them to HS92."""
    detail_dfs = {
        source: extract(df, source, years, rules=rules)
        for source, df in records.items()
    }
    return {
        source: recode(df, correlation, source, rules.match_nulls)
        for source, df in detail_dfs.items()
    }


def convert(
    detail_df: DataFrame,
    correlation: DataFrame,
    source: str,
    match_nulls: bool = True,
    catch_all: str | None = CATCH_ALL,
) -> DataFrame:
    """Recode SITC detail rows to six-digit HS92 and sum those that map to the same code."""
    return sum_cells(recode(detail_df, correlation, source, match_nulls, catch_all))


def truncate_codes(trade: DataFrame, digits: int = HEADING_DIGITS) -> DataFrame:
    """Truncate each row's code to a coarser level without aggregating."""
    return trade.withColumns(
        {"aggregate_level": F.lit(digits), CODE: code_prefix(CODE, digits)}
    )


def roll_up(trade: DataFrame, digits: int = HEADING_DIGITS) -> DataFrame:
    """Sum HS92 rows by code prefix. Null codes form their own group."""
    return sum_cells(truncate_codes(trade, digits))


def sum_cells(trade: DataFrame) -> DataFrame:
    """Sum values by level, flow and cell. Missing values count as 0 and duplicates are included."""
    return trade.groupBy("aggregate_level", *FLOW_CELL_KEYS).agg(
        total(VALUE).alias(VALUE)
    )
