"""Build the product dimensions, each with exactly one row per heading.

Duplicate lookup keys would fan out joined facts, so they are deduplicated to their minimum entry,
regardless of row order. `find_duplicate_codes` and `find_duplicate_name_codes` report these keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import CHAPTER_DIGITS, HEADING_DIGITS
from tradeloom.functions.codes import chapter_of, has_depth
from tradeloom.schemas import CODE

# The identifier for HS92 in the code lists.
HS92_CODE_LIST = "H0"

# Display colours of the product communities, in assignment order.
PALETTE = tuple("""
    #74c0e2 #406662 #549e95 #8abdb6 #bcd8af #a8c380 #ede788 #d6c650 #dc8e7a #d05555 #bf3251
    #872a41 #993f7b #7454a6 #a17cb0 #d1a1bc #a1aafb #5c57d9 #1c26b3 #4d6fd0 #7485aa #635b56
    """.split())


def _filter_code_list(product_codes: DataFrame, code_list: str) -> DataFrame:
    return product_codes.where(F.col("classification") == code_list)


def _descriptions(product_codes: DataFrame, code_list: str, digits: int) -> DataFrame:
    codes_df = _filter_code_list(product_codes, code_list).where(
        has_depth("code", digits)
    )
    return codes_df.groupBy("code").agg(F.min("description"))


def headings(product_codes: DataFrame, code_list: str = HS92_CODE_LIST) -> DataFrame:
    """Return the four-digit codes of a code list with their full names."""
    descriptions_df = _descriptions(product_codes, code_list, HEADING_DIGITS)
    return descriptions_df.toDF(CODE, "commodity_fullname_english")


def chapters(product_codes: DataFrame, code_list: str = HS92_CODE_LIST) -> DataFrame:
    """Return the two-digit codes of a code list with their full names."""
    descriptions_df = _descriptions(product_codes, code_list, CHAPTER_DIGITS)
    return descriptions_df.toDF("group_code", "group_fullname_english")


def commodities(product_codes: DataFrame, code_list: str = HS92_CODE_LIST) -> DataFrame:
    """Return each heading with its name, chapter code and, if available, chapter name."""
    return (
        headings(product_codes, code_list)
        .withColumn("group_code", chapter_of(CODE))
        .join(chapters(product_codes, code_list), "group_code", "left")
        .select(
            CODE, "commodity_fullname_english", "group_code", "group_fullname_english"
        )
    )


def short_names(headings_df: DataFrame, product_names: DataFrame) -> DataFrame:
    """Return each heading in `headings_df` with its full name and, if available, short name."""
    names_df = (
        product_names.where(has_depth("hs", HEADING_DIGITS))
        .groupBy(F.col("hs").alias(CODE))
        .agg(F.min("product_name").alias("commodity_shortname_english"))
    )
    return headings_df.select(CODE, "commodity_fullname_english").join(
        names_df, CODE, "left"
    )


def community_members(headings_df: DataFrame, product_names: DataFrame) -> DataFrame:
    """Add `community_code` and `community_name` to each heading in `headings_df`."""
    code = F.col("group_id")
    name = F.col("group_name")
    community = F.struct(code.alias("community_code"), name.alias("community_name"))
    nulls_last_key = F.struct(code.isNull(), code, name.isNull(), name)
    lookup_df = (
        product_names.where(has_depth("hs", HEADING_DIGITS))
        .groupBy(F.col("hs").alias(CODE))
        .agg(F.min_by(community, nulls_last_key).alias("community"))
    )
    return headings_df.join(lookup_df.select(CODE, "community.*"), CODE, "left")


def communities(
    headings_df: DataFrame,
    product_names: DataFrame,
    palette: Sequence[str] = PALETTE,
    order_by: str = CODE,
) -> DataFrame:
    """Return each heading in `headings_df` with its community and that community's colour.

    Colours are assigned to communities in order of first appearance when the headings are sorted
    by `order_by`. Headings without a community form a single group, which also gets a colour.
    """
    members_df = community_members(headings_df, product_names)
    first_seen_df = members_df.groupBy("community_code").agg(
        F.min(order_by).alias("first")
    )
    # Collecting one extra row is enough to detect that the palette is too small.
    community_rows = first_seen_df.orderBy("first", "community_code").take(
        len(palette) + 1
    )
    if len(community_rows) > len(palette):
        raise ValueError(
            f"there are more communities than the palette's {len(palette)} colours"
        )
    color_exprs = [
        F.when(F.col("community_code").eqNullSafe(row.community_code), color)
        for row, color in zip(community_rows, palette)
    ]
    color = F.coalesce(*color_exprs, F.lit(None).cast("string"))
    return members_df.select(
        CODE, "community_code", "community_name", color.alias("community_color")
    )


def find_duplicate_codes(
    product_codes: DataFrame, code_list: str = HS92_CODE_LIST
) -> DataFrame:
    """Return the duplicate codes in a code list with their `row_count`."""
    return _find_duplicate_keys(_filter_code_list(product_codes, code_list), "code")


def find_duplicate_name_codes(product_names: DataFrame) -> DataFrame:
    """Return the duplicate codes in the short names table with their `row_count`."""
    return _find_duplicate_keys(product_names, "hs")


def _find_duplicate_keys(lookup_df: DataFrame, key: str) -> DataFrame:
    by_key = lookup_df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("code"))
    return by_key.agg(F.count("*").alias("row_count")).where(F.col("row_count") > 1)
