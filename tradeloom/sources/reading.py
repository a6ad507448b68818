"""Read files and partitioned directories, validating them against a declared schema."""

import operator
from collections.abc import Collection
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    NullType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tradeloom.sources.locations import Location, parse_partition_values

FORMATS = ("parquet", "orc", "csv")
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
}

# String columns that may be stored as numbers. Product codes may not: leading zeros matter.
_NUMERIC_LABELS = ("group_id",)

# Per-type sentinels, far outside the range of real data, that are read when a column is missing.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent column'",
    "tinyint": "-127Y",
    "smallint": "-32767S",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "float": "-3E38F",
    "double": "-1E308D",
    "timestamp": "TIMESTAMP '9999-12-30 00:00:00Z'",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimiser can prune from query plans."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        ]
    )


def read_validated(
    location: Location,
    schema: StructType,
    file_format: str = "parquet",
    keep_others: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a file or a Hive-partitioned directory, failing fast on a schema mismatch.

    Undeclared columns are dropped, or appended if `keep_others` is set. Multiline CSV values are
    opt-in through `line_breaks`, since such files cannot be split across tasks.
    """
    read_schema = validate_schema(location, schema, file_format, line_breaks)
    extra_fields = [
        field for field in read_schema if keep_others and field.name not in schema.names
    ]
    options = _get_reader_options(file_format, line_breaks)
    df = location.spark.read.load(location.escaped, file_format, read_schema, **options)
    return conform_to_schema(df, StructType([*schema, *extra_fields]))


def read_stream(
    location: Location,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Streaming version of `read_validated`. A file with a missing column fails its micro-batch."""
    read_schema = validate_schema(location, schema, file_format, line_breaks)
    sentinel_schema, has_missing_column = _build_missing_column_check(
        read_schema, schema
    )
    reader = location.spark.readStream.schema(
        read_schema if file_format == "csv" else sentinel_schema
    )
    # By default Spark ignores a file that arrives with a timestamp more than a week old.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = location.escaped
    if location.is_file():
        # File streams require a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    df = reader.load(path, file_format, **_get_reader_options(file_format, line_breaks))
    error_expr = F.raise_error(f"a file of {location.path} lacks a column")
    return conform_to_schema(
        df.where(F.when(has_missing_column, error_expr).otherwise(True)), schema
    )


def validate_schema(
    location: Location,
    expected_schema: StructType,
    file_format: str = "parquet",
    line_breaks: bool = False,
) -> StructType:
    """Validate that every file has the expected columns and return the read schema.

    Spark would fill a missing column with nulls, which aggregate into plausible zeros. Types are
    inferred from one sample file, and the executors check the rest for missing columns.
    """
    if not location.exists():
        raise FileNotFoundError(f"there is no table at {location.path}")
    spark = location.spark
    options = _get_reader_options(file_format, line_breaks)
    if location.is_file():
        return _validate_file_schema(
            location, {}, expected_schema, file_format, options
        )
    sample_file = location.first_data_file()
    if sample_file is None:
        return expected_schema
    partition_values = parse_partition_values(sample_file)
    read_schema = _validate_file_schema(
        location / sample_file, partition_values, expected_schema, file_format, options
    )

    if file_format == "csv":
        df = spark.read.load(location.escaped, file_format, read_schema, **options)
        try:
            df.write.format("noop").mode("append").save()
        except (Py4JJavaError, PySparkException) as error:
            if "CSV header" not in str(error):
                raise
            raise SchemaError(
                f"the files of {location.path} differ in their headers"
            ) from error
        return read_schema

    # Footer statistics rule out the sentinels in files with all columns, so most are not scanned.
    sentinel_schema, has_missing_column = _build_missing_column_check(
        read_schema, expected_schema, skip=partition_values
    )
    df = spark.read.load(location.escaped, file_format, sentinel_schema)
    flagged_files_df = (
        df.where(has_missing_column).select("_metadata.file_path").distinct()
    )
    for (path,) in flagged_files_df.toLocalIterator():
        _validate_file_schema(
            Location(spark, unquote(path)),
            partition_values,
            expected_schema,
            file_format,
            options,
        )
    return read_schema


def _get_reader_options(file_format: str, line_breaks: bool) -> dict:
    return {**_CSV_OPTIONS, "multiLine": line_breaks} if file_format == "csv" else {}


def _build_missing_column_check(
    read_schema: StructType, expected_schema: StructType, skip: Collection[str] = ()
) -> tuple[StructType, Column]:
    """Return a schema that defaults missing columns to sentinels, and a predicate to detect them.

    Booleans have no unused value, so null serves as their sentinel.
    """
    fields, conditions = [], [F.lit(False)]
    for field in read_schema:
        data_type = field.dataType
        if (
            field.name in expected_schema.names
            and field.name not in skip
            and data_type != NullType()
        ):
            sentinel = _MISSING_COLUMN_SENTINELS.get(data_type.simpleString())
            if isinstance(data_type, DecimalType):
                sentinel = f"-{'9' * data_type.precision}E-{data_type.scale}BD"
            column = F.col(field.name)
            conditions.append(
                column == F.expr(sentinel) if sentinel else column.isNull()
            )
            field = StructField(
                field.name, data_type, True, sentinel and {"EXISTS_DEFAULT": sentinel}
            )
        fields.append(field)
    return StructType(fields), reduce(operator.or_, conditions)


def _validate_file_schema(
    location: Location,
    partition_columns: Collection[str],
    expected_schema: StructType,
    file_format: str,
    options: dict,
) -> StructType:
    file_schema = location.spark.read.load(
        location.escaped, file_format, **options
    ).schema
    missing = [
        name
        for name in expected_schema.names
        if name not in (*file_schema.names, *partition_columns)
    ]
    if missing:
        raise SchemaError(f"{location.path} lacks the columns {', '.join(missing)}")

    fields = []
    for field in file_schema:
        data_type = field.dataType
        if field.name in expected_schema.names:
            expected_type = expected_schema[field.name].dataType
            data_type = (
                expected_type
                if file_format == "csv"
                else _resolve_read_type(field, expected_type, location)
            )
        if field.name not in partition_columns:
            fields.append(StructField(field.name, data_type))
    return StructType(
        fields
        + [
            expected_schema[name]
            for name in partition_columns
            if name in expected_schema.names
        ]
    )


def _resolve_read_type(
    field: StructField, expected_type: DataType, location: Location
) -> DataType:
    """Return the type to read a stored field with, or raise if it is incompatible.

    Numbers are read as stored and cast afterwards, since the Parquet reader cannot cast on read.
    """
    actual_type = field.dataType
    if actual_type == expected_type or (actual_type, expected_type) == (
        TimestampNTZType(),
        TimestampType(),
    ):
        return expected_type
    accepts_numeric = (
        isinstance(expected_type, NumericType) or field.name in _NUMERIC_LABELS
    )
    if isinstance(actual_type, NullType) or (
        accepts_numeric and isinstance(actual_type, NumericType)
    ):
        return actual_type
    raise SchemaError(
        f"{location.path} holds {field.name} as {actual_type.simpleString()}, "
        f"not {expected_type.simpleString()}"
    )
