"""Parse a delivery whose partition values still have Hive-style prefixes (`year=1990`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import FLOWS
from tradeloom.functions.codes import strip_key_prefix
from tradeloom.schemas import TRADE, TRADE_COLUMNS

# Patterns that values must fully match after their prefix is stripped, in validation order.
_VALIDATION_PATTERNS = {
    "aggregate_level": "[0-6]",
    "trade_flow": "|".join(FLOWS),
    "year": "[0-9]{4}",
    "reporter_iso": "[a-z]{3}",
}


def _parse_column(name: str) -> Column:
    text = strip_key_prefix(name)
    # Use \z because $ would accept a trailing newline.
    return F.when(text.rlike(rf"\A(?:{_VALIDATION_PATTERNS[name]})\z"), text).cast(
        TRADE[name].dataType
    )


def _reject_reason() -> Column:
    return F.coalesce(
        *[F.when(_parse_column(name).isNull(), name) for name in _VALIDATION_PATTERNS]
    )


def parse_delivery(landing_df: DataFrame) -> DataFrame:
    """Parse and cast each row's partition values (null if invalid) and add a `reject_reason`.

    The reason is the name of the first invalid column, or null for a valid row.
    """
    parsed_columns = {name: _parse_column(name) for name in _VALIDATION_PATTERNS}
    return landing_df.withColumns({**parsed_columns, "reject_reason": _reject_reason()})


def accepted_rows(landing_df: DataFrame) -> DataFrame:
    """Return the valid rows as raw trade records."""
    return (
        parse_delivery(landing_df)
        .where(F.col("reject_reason").isNull())
        .select(*TRADE_COLUMNS)
    )


def rejected_rows(landing_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their original values, so that the sender can fix them."""
    flagged_df = landing_df.withColumn("reject_reason", _reject_reason())
    return flagged_df.where(F.col("reject_reason").isNotNull())
