"""Group codes into families: the connected components of the conversion graph.

Classifications split the goods within a family differently but agree on the total, so series
aggregated by family are comparable across classifications without choosing a target code.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import SOURCES
from tradeloom.networks.components import connected_components
from tradeloom.operators.consolidation import source_count, source_sums
from tradeloom.schemas import CODE, FILING_KEYS, VALUE

NO_FAMILY = "none"


def code_families(correlation: DataFrame) -> DataFrame:
    """Map each code to its `family`, identified by its smallest `classification:code` label."""
    labels = [F.concat(F.lit(f"{source}:"), source) for source in SOURCES]
    # Connect each row's codes through its first non-null code. The self-loop keeps isolated codes.
    links = correlation.select(F.coalesce(*labels), F.explode(F.array(*labels))).toDF(
        "a", "b"
    )
    label_parts = F.split("node", ":", 2)
    return connected_components(links.dropna()).select(
        label_parts[0].alias("classification"),
        label_parts[1].alias("code"),
        F.col("component").alias("family"),
        F.col("size").alias("family_size"),
    )


def family_series(detail: DataFrame, families: DataFrame) -> DataFrame:
    """Consolidate the unioned detail records of all sources by family instead of by heading."""
    lookup = families.select("classification", "code", "family").toDF(
        "source", CODE, "family"
    )
    keys = ("trade_flow", *FILING_KEYS, "partner_iso", "family")
    with_family = detail.join(lookup, ["source", CODE], "left").fillna(
        {"family": NO_FAMILY}
    )
    return source_sums(with_family, keys).select(
        *keys, VALUE, source_count().alias("source_count")
    )
