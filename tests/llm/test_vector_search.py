"""Test M-tree vector search against a brute-force reference."""

import math
import operator

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.helpers import row_multiset, make_df
from tests.llm.samples import with_conflicting_columns
from tradeloom.llm import queries
from tradeloom.llm.mtree import MTree
from tradeloom.llm.vector_search import build_index, quantize, top_k

VECTORS = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        nearest = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        )


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(0, 3)),
        elements=st.integers(-4, 4),
    ),
    st.integers(2, 6),
    st.integers(1, 7),
)
def test_mtree_matches_brute_force_including_ties(vectors, page_size, k):
    ids = np.arange(len(vectors))
    nearest = MTree.bulk_load(ids, vectors, page_size).search(vectors, k, ids)
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows, k)
    ]
    assert list(zip(nearest.query, nearest.vec_id, nearest.score)) == expected


def test_stored_bounds_prune_most_computations_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
    vectors += rng.normal(scale=0.05, size=vectors.shape)
    tree = MTree.bulk_load(np.arange(4000), vectors, 16)
    nearest = tree.search(vectors[:50], 3)
    assert (
        nearest.vec_id == np.argsort(-vectors[:50] @ vectors.T)[:, :3].ravel()
    ).all()
    assert nearest.scores_computed < 0.1 * 50 * 4000

    tree_without_parent_pruning = MTree(
        **{**vars(tree), "parent_distance": tree.parent_distance + 1e9}
    )
    assert (
        nearest.scores_computed
        < tree_without_parent_pruning.search(vectors[:50], 3).scores_computed
    )


def test_top_k_handles_edge_cases_across_shards_and_blocks(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(2).integers(-3, 4, (200, 4)).tolist())
    )
    valid_rows += [(300 + i, [3, 3, 3, 3]) for i in range(100)]
    valid_rows += [
        (-1, []),
        (-2, [9]),
        (-3, [0] * 4 + [7] * 500),
        (-4, [5, 0]),
        (-4, [5, 0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, [*valid_rows, (None, [9]), (-5, None), (-6, [9, None])], VECTORS)
    )
    index = build_index(vectors_df, shard_rows=70, page_size=4)
    result_df = top_k(
        index, vectors_df.where("vec_id < 30 OR vec_id = 300"), 4, block_rows=10
    )
    query_rows = [row for row in valid_rows if row[0] < 30 or row[0] == 300]
    assert row_multiset(result_df) == row_multiset(
        brute_force_top_k(query_rows, valid_rows, 4)
    )


def test_top_k_handles_few_or_no_candidates(spark):
    rows = [(1, [0.5]), (2, [-2.0]), (3, [math.inf]), (4, [math.nan])]
    vectors_df = make_df(spark, rows, "vec_id long, vector array<float>")
    index = build_index(vectors_df)
    assert row_multiset(top_k(index, vectors_df, 5)) == row_multiset(
        [(1, 1, 2, -1.0), (2, 1, 1, -1.0)]
    )
    assert top_k(index, vectors_df.limit(0), 5).collect() == []
    assert top_k(build_index(vectors_df.limit(0)), vectors_df, 5).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = make_df(
        spark, [([0.5, -0.001, math.nan, -math.inf, None],)], "vector array<float>"
    )
    assert vectors_df.select(quantize(F.col("vector"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_raises_on_int64_score_overflow(spark):
    vectors_df = make_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS)
    with pytest.raises(Exception, match="64 bits"):
        top_k(build_index(vectors_df), vectors_df, 1).collect()


def test_query_matches_brute_force(spark, corpus_folder):
    embeddings = pq.read_table(f"{corpus_folder}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert row_multiset(
        queries.nearest_embeddings(spark, corpus_folder)
    ) == row_multiset(expected)
