"""Test that corpus queries match their DuckDB SQL equivalents, where one is defined."""

import duckdb
import pytest

from tests.helpers import assert_same_table
from tradeloom.llm import queries


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL, "pages"),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL, "embeddings"),
    ],
    ids=["url_verdicts", "nearest_embeddings"],
)
def test_query_matches_duckdb_on_generated_tables(
    spark, corpus_folder, query, statement, table
):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_folder}/{table}.parquet").create_view(table)
        expected = conn.sql(statement).to_arrow_table().to_pandas()
    assert_same_table(query(spark, corpus_folder), expected)
