"""Helpers for identifying rows and joining results back to them, regardless of ids or other columns."""

import operator
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.lookups import KeyBloomFilter
from tradeloom.sources.scratch import materialize

# Maximum sample size for broadcasting ids, which take a few tens of bytes each.
_MAX_BROADCAST_IDS = 1_000_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return a 16-byte digest that identifies a text across the whole corpus."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def text_hash() -> Column:
    """Return a 64-bit hash that distinguishes the texts of rows with the same id."""
    return F.xxhash64(text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    temp_name = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_name, struct)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_to_docs(
    docs: DataFrame, results: DataFrame, keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Null-safe join `results` to `docs`; `keys` maps result columns to expressions on `docs`.

    Except in a semi or anti join, the non-key columns of `results` are added to the documents. Its
    join keys must be unique. It grows with the corpus, so it is never broadcast; but it is narrow,
    so a shuffle hash join is used to avoid sorting the texts.
    """
    temp_name = unique_column_name(docs, "found")
    result = F.col(temp_name)
    condition = reduce(
        operator.and_, [expr.eqNullSafe(result[key]) for key, expr in keys.items()]
    )
    joined = docs.join(
        results.select(F.struct("*").alias(temp_name)).hint("shuffle_hash"),
        condition,
        how,
    )
    if temp_name not in joined.columns:
        return joined
    value_cols = {
        column: result[column] for column in results.columns if column not in keys
    }
    return joined.withColumns(value_cols).drop(temp_name)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same key, allowing Spark to split skewed partitions.

    Spark can't do so if the join reuses the aggregate's partitioning, so it is materialized first.
    """
    return df.join(materialize(agg_df), join_key, how)


def materialize_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row id column and materialize, so that task retries cannot change the ids."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int | None
) -> DataFrame:
    """Join the distinct rows of `labels` to their document's `text` on `doc_id`.

    If `max_rows` is set, sample at most that many labels by taking those with the lowest hashes.
    """
    selected_labels = labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    if max_rows is None:
        docs = _prefilter_labelled_docs(docs.select("doc_id", "text"), labels)
    else:
        selected_labels = selected_labels.orderBy(F.xxhash64(*labels.columns)).limit(
            max_rows
        )
        if max_rows <= _MAX_BROADCAST_IDS:
            selected_labels = F.broadcast(selected_labels)
    return docs.select("doc_id", "text").join(selected_labels, "doc_id")


def _prefilter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Bloom-filter to labelled documents (plus a few false positives) to avoid shuffling every text."""
    key = F.xxhash64("doc_id")
    bloom_filter = KeyBloomFilter(
        docs.join(labels, "doc_id", "left_semi").select(key.alias("key"))
    )

    @F.arrow_udf("boolean")
    def might_be_labelled(keys: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.may_hold(keys.to_numpy()))

    return docs.where(might_be_labelled.asNondeterministic()(key))
