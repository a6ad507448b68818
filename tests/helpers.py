"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from pathlib import Path
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.sources.inputs import INPUT_SCHEMAS


def arrow_table(records, schema):
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, records, schema):
    """Create a DataFrame from tuples and a schema given as a StructType or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(records, schema), schema)


def write_parquet(path, records, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(records, schema), path)


def write_inputs(input_dir, tables):
    """Write all input tables as Parquet, using an empty table for any missing from `tables`."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(input_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(input_dir)


def row_multiset(records):
    """Return a multiset of rows for order-insensitive comparison, treating NaNs as equal."""
    records = records.collect() if hasattr(records, "collect") else records
    return Counter(tuple(map(_normalize_nan, record)) for record in records)


def _normalize_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def run_sql(input_dir, sql):
    """Run a SQL query in DuckDB against the tables in `input_dir`."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table().to_pandas()


def assert_same_table(actual, expected, tolerance=1e-11):
    """Assert that column names, types and rows match, ignoring row order and float error."""
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=tolerance, atol=1e-11
    )


def _sort_rows(df):
    df = df.copy() if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()
    for name in df.select_dtypes("datetimetz"):
        df[name] = df[name].dt.tz_convert("UTC")
    sort_columns = sorted(df.columns, key=lambda name: df[name].dtype.kind == "f")
    return df.sort_values(sort_columns, ignore_index=True)


def parquet_file_mtimes(root_dir):
    """Map the relative path of each Parquet file under `root_dir` to its modification time."""
    paths = Path(root_dir).rglob("*.parquet")
    return {str(path.relative_to(root_dir)): path.stat().st_mtime_ns for path in paths}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def partition_columns(table_dir):
    """Return the distinct tuples of partition column names in a table's file paths."""
    paths = (Path(path).parent.parts for path in parquet_file_mtimes(table_dir))
    return {tuple(part.partition("=")[0] for part in parts) for parts in paths}


def count_spark_jobs(spark, func):
    """Count the Spark jobs triggered by `func`, including those submitted from its threads."""
    job_group = uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted by a test")
    try:
        func()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
