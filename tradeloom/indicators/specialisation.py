"""Export specialisation: revealed comparative advantage (RCA), proximity and similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.codes import is_product
from tradeloom.networks.overlaps import compute_overlaps
from tradeloom.schemas import CODE, EXPORTS, FILING_KEYS

# Round so that floating-point error cannot push an RCA of exactly 1 below the threshold.
_RCA_DECIMALS = 9


def export_shares(yrc: DataFrame) -> DataFrame:
    """Compute each heading's share of a country's yearly exports, excluding null and catch-all codes."""
    share = F.col(EXPORTS) / F.sum(EXPORTS).over(Window.partitionBy(*FILING_KEYS))
    exports_df = yrc.where((F.col(EXPORTS) > 0) & is_product(CODE))
    return exports_df.select(*FILING_KEYS, CODE, EXPORTS, share.alias("export_share"))


def revealed_advantage(yrc: DataFrame) -> DataFrame:
    """Compute Balassa's RCA: a heading's share of a country's exports divided by its world share."""
    shares_df = export_shares(yrc)
    world_share = F.col(EXPORTS) / F.sum(EXPORTS).over(Window.partitionBy("year"))
    world_shares_df = (
        shares_df.groupBy("year", CODE)
        .agg(F.sum(EXPORTS).alias(EXPORTS))
        .select("year", CODE, world_share.alias("world_share"))
    )
    rca = F.col("export_share") / F.col("world_share")
    has_advantage = F.round(rca, _RCA_DECIMALS) >= 1
    return shares_df.join(world_shares_df, ["year", CODE]).select(
        *FILING_KEYS,
        CODE,
        "export_share",
        rca.alias("rca"),
        has_advantage.alias("advantaged")
    )


def filter_specialisations(rca_df: DataFrame) -> DataFrame:
    """Return the headings in which each country has a revealed comparative advantage, per year."""
    return rca_df.where("advantaged").select(*FILING_KEYS, CODE)


def product_proximity(specialisations_df: DataFrame) -> DataFrame:
    """Compute product-space proximity: the minimum conditional probability of co-specialisation."""
    pairs_df = compute_overlaps(specialisations_df, item=CODE, feature="reporter_iso")
    return pairs_df.select(
        "year",
        F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"),
        F.col("shared").alias("shared_reporters"),
        (F.col("shared") / F.col("larger_size")).alias("proximity"),
    )


def export_similarity(yrc: DataFrame) -> DataFrame:
    """Compute the Finger-Kreinin index for each pair of countries whose export baskets overlap."""
    pairs_df = compute_overlaps(
        export_shares(yrc), item="reporter_iso", feature=CODE, weight="export_share"
    )
    return pairs_df.select(
        "year",
        F.col("item_a").alias("reporter_a"),
        F.col("item_b").alias("reporter_b"),
        F.col("shared").alias("shared_headings"),
        F.col("shared_weight").alias("similarity"),
    )
