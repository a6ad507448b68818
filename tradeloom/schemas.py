"""Column names, keys and schemas for all input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CODE = "commodity_code"
VALUE = "trade_value_usd"
EXPORTS = "trade_value_usd_exp"
IMPORTS = "trade_value_usd_imp"
MEASURES = (EXPORTS, IMPORTS)

# A filing is all the data reported by one country for one year.
FILING_KEYS = ("year", "reporter_iso")
# A link is one product traded between two countries. Its yearly values form a time series.
LINK_KEYS = ("reporter_iso", "partner_iso", CODE)
FLOW_LINK_KEYS = ("trade_flow", *LINK_KEYS)
# A cell is a link in a single year.
CELL_KEYS = ("year", *LINK_KEYS)
FLOW_CELL_KEYS = ("trade_flow", *CELL_KEYS)
# Identifies the record a revision applies to. This key is not unique in the raw tables.
RECORD_KEYS = ("source", "aggregate_level", *FLOW_CELL_KEYS)

TRADE_COLUMNS = ("aggregate_level", *FLOW_CELL_KEYS, VALUE)
PARTITION_COLUMNS = ("aggregate_level", "trade_flow", "year", "reporter_iso")

# Each column has the same type in every table. Unlisted columns default to StringType.
_COLUMNS_BY_TYPE = {
    IntegerType(): ("aggregate_level", "year", "version"),
    LongType(): (
        "revision_id",
        "revision_count",
        "withdrawal_count",
        "late_count",
        "row_count",
        "file_count",
        "size_bytes",
    ),
    DoubleType(): (
        VALUE,
        *MEASURES,
        "hs92_usd",
        "sitc2_usd",
        "sitc1_usd",
        "total_usd",
        "weight",
    ),
    BooleanType(): ("withdrawn",),
    DateType(): ("revised_on",),
    TimestampType(): (
        "revised_at",
        "received_at",
        "first_revised_at",
        "last_revised_at",
        "valid_from",
        "valid_to",
    ),
}
_TYPE_BY_COLUMN = {
    name: dtype for dtype, names in _COLUMNS_BY_TYPE.items() for name in names
}


def _build_schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, _TYPE_BY_COLUMN.get(name, StringType())) for name in names]
    )


def _build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


TRADE = _build_schema(*TRADE_COLUMNS)
SOURCED_TRADE = _build_schema(*RECORD_KEYS, VALUE)
SOURCE_SUMS = _build_schema(*TRADE_COLUMNS, "hs92_usd", "sitc2_usd", "sitc1_usd")

LANDING = _build_string_schema(*PARTITION_COLUMNS, "partner_iso", CODE).add(
    VALUE, DoubleType()
)
QUARANTINE = StructType([*LANDING, StructField("reject_reason", StringType())])

REVISIONS = _build_schema(
    "revision_id", *RECORD_KEYS, VALUE, "withdrawn", "revised_at", "received_at"
)
LATEST_REVISIONS = _build_schema(
    *RECORD_KEYS, VALUE, "withdrawn", "revision_id", "revised_at"
)
REVISION_HISTORY = _build_schema(
    "revision_id", *RECORD_KEYS, VALUE, "withdrawn", "version", "valid_from", "valid_to"
)
REVISION_ACTIVITY = _build_schema(
    "revised_on", "source", "year", "revision_count", "withdrawal_count", "late_count"
)
FILING_SESSIONS = _build_schema(
    "reporter_iso",
    "year",
    "first_revised_at",
    "last_revised_at",
    "revision_count",
    "withdrawal_count",
)

CORRELATION = _build_schema("sitc1", "sitc2", "hs92")
PRODUCT_CODES = _build_schema("classification", "code", "description")
PRODUCT_NAMES = _build_schema("hs", "product_name", "group_id", "group_name")
COUNTRIES = _build_schema("country_iso", "country_name", "continent")
CONVERSION_WEIGHTS = _build_schema("sitc2", "heading", "weight")
MANIFEST = _build_schema(
    "table_name",
    "source",
    *PARTITION_COLUMNS,
    "row_count",
    "total_usd",
    "file_count",
    "size_bytes"
)

# Fact table names abbreviate their grain: year (y), reporter (r), partner (p), commodity (c).
FACT_KEYS = {
    "yrpc": CELL_KEYS,
    "yrp": (*FILING_KEYS, "partner_iso"),
    "yrc": (*FILING_KEYS, CODE),
    "yr": FILING_KEYS,
    "yc": ("year", CODE),
    "yr_groups": (*FILING_KEYS, "group_code"),
    "yr_communities": (*FILING_KEYS, "community_code"),
}
FACTS = {name: _build_schema(*keys, *MEASURES) for name, keys in FACT_KEYS.items()}

DIMENSIONS = {
    "commodities": _build_schema(
        CODE, "commodity_fullname_english", "group_code", "group_fullname_english"
    ),
    "communities": _build_schema(
        CODE, "community_code", "community_name", "community_color"
    ),
    "commodities_shortnames": _build_schema(
        CODE, "commodity_fullname_english", "commodity_shortname_english"
    ),
    "countries": COUNTRIES,
}
