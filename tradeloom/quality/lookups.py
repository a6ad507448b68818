"""Referential integrity and key uniqueness checks for the star schema's lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.codes import chapter_of
from tradeloom.operators import dimensions
from tradeloom.operators.frames import union_with_label
from tradeloom.schemas import CODE


def lookup_integrity(
    yrpc: DataFrame,
    product_codes: DataFrame,
    product_names: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Report duplicate and unmatched keys, with the affected row count per `finding` and `code`."""
    headings = dimensions.headings(product_codes).select(F.col(CODE).alias("code"))
    heading_counts = headings.withColumn("row_count", F.lit(1).cast("long"))
    chapters = dimensions.chapters(product_codes)
    community_members = product_names.where(F.col("group_id").isNotNull())
    lookup_findings = {
        "repeated_code": dimensions.find_duplicate_codes(product_codes),
        "repeated_name": dimensions.find_duplicate_name_codes(product_names),
        "no_chapter": heading_counts.join(
            chapters, chapter_of("code") == F.col("group_code"), "left_anti"
        ),
        "no_community": heading_counts.join(
            community_members, F.col("code") == F.col("hs"), "left_anti"
        ),
    }

    country_codes = countries.select(F.col("country_iso").alias("code"))
    foreign_keys = {
        "unlisted_heading": (CODE, headings),
        "unlisted_reporter": ("reporter_iso", country_codes),
        "unlisted_partner": ("partner_iso", country_codes),
    }
    lookup_keys = union_with_label(
        {finding: codes for finding, (_, codes) in foreign_keys.items()}, "finding"
    )
    # Unpivot to count all three foreign keys in a single scan of the fact table.
    fact_key_counts = (
        yrpc.select(
            *[F.col(key).alias(finding) for finding, (key, _) in foreign_keys.items()]
        )
        .unpivot([], None, "finding", "code")
        .groupBy("finding", "code")
        .agg(F.count("*").alias("row_count"))
    )
    return union_with_label(lookup_findings, "finding").unionByName(
        fact_key_counts.join(lookup_keys, ["finding", "code"], "left_anti")
    )
