"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import spanning_forest
from tests.helpers import row_multiset, make_df
from tests.llm import literal
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tradeloom.llm import arrays, hyperminhash, queries
from tradeloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tradeloom.llm.set_links import find_cross_group_links


def similar_pairs(sets, similarity):
    threshold = Fraction(str(similarity))
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and 0.7 <= len(right) / len(left) <= 1.5:
            overlap = len(left & right)
            if (
                overlap
                and Fraction(overlap, len(left) + len(right) - overlap) >= threshold
            ):
                yield a, b


def brute_force_duplicate_groups(ids, texts, width, similarity):
    shingle_sets = [literal.shingles(text, width) for text in texts]
    _, component_by_node = spanning_forest(similar_pairs(shingle_sets, similarity))
    for i, doc_id in enumerate(ids):
        non_null_ids = [
            ids[member]
            for member in component_by_node.get(i, {i})
            if ids[member] is not None
        ]
        canonical_id = min(non_null_ids, default=None)
        yield doc_id, len(shingle_sets[i]), canonical_id, canonical_id == doc_id


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def build_sketches(*sets):
    return hyperminhash.sketch(
        np.concatenate(sets), arrays.lengths_to_offsets(list(map(len, sets)))
    )


@pytest.mark.parametrize("size", [40, 400, 40_000])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.85])
def test_jaccard_estimates_are_unbiased_and_within_error_bounds(size, similarity):
    rng = np.random.default_rng(1)
    n_exclusive = round(size * (1 - similarity) / 2)
    unions = rng.integers(-(2**63), 2**63, (50, size))
    sizes = np.full(len(unions), size - n_exclusive)
    left = build_sketches(*unions[:, n_exclusive:])
    right = build_sketches(*unions[:, :-n_exclusive])
    errors = hyperminhash.estimate_jaccard(left, right, sizes, sizes) - similarity
    assert abs(errors.mean()) < 0.015
    assert abs(errors).max() < 4 * hyperminhash.standard_error(similarity)


def test_unrelated_sketches_collide_at_expected_rate():
    registers = build_sketches(
        *np.random.default_rng(2).integers(-(2**63), 2**63, (600, 2000))
    )
    collisions = (registers[:300, None] == registers[300:]).sum(axis=2).mean()
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions([2000], [2000])[0], rel=0.1
    )


def test_groups_near_threshold_match_brute_force_with_small_blocks(spark):
    rng = random.Random(1)
    variants = [
        apply_random_edits(generate_text("cloud", 120), rng.randrange(1, 5), rng)
        for _ in range(250)
    ]
    edit_chain = [generate_text("chain", 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    shared_prefix_texts = [
        f"{generate_text('passage', 100)} {generate_text(i, rng.randrange(5, 30))}"
        for i in range(120)
    ]
    words = [f"w{i}" for i in range(22)]
    boundary_texts = [" ".join(words), " ".join(words[3:]), " ".join(words[:-4])]
    edge_case_texts = [
        "a b",
        "A\nB ",
        "a b c",
        "b a",
        "É",
        "é",
        LONG_TEXT + " and more",
    ]
    texts = [
        *variants,
        *edit_chain,
        *shared_prefix_texts,
        *boundary_texts,
        *edge_case_texts,
        *[generate_text("copied")] * 200,
    ]
    rng.shuffle(texts)
    rows = [
        *EDGE_CASE_ROWS,
        *[(100 + i, text, "en", "a") for i, text in enumerate(texts)],
    ]

    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = find_near_duplicates(
        docs, SimilarityConfig(3, 0.85), block_elements=20_000
    )
    assert row_multiset(actual) == row_multiset(
        brute_force_duplicate_groups(*list(zip(*rows))[:2], 3, 0.85)
    )


def test_cross_group_links_match_brute_force_components(spark):
    rng = random.Random(2)
    sets = [set(rng.sample(range(26), rng.randrange(17, 21))) for _ in range(150)]
    members = [(0, node, 0 if node < 40 else node) for node in range(len(sets))]
    actual = find_cross_group_links(
        make_df(spark, members, "crowd long, node long, group long"),
        make_df(
            spark, list(enumerate(map(list, sets))), "node long, elements array<long>"
        ),
        0.85,
        block_elements=10_000,
    )
    expected = [(members[a][2], members[b][2]) for a, b in similar_pairs(sets, 0.85)]
    assert (
        spanning_forest([*actual.collect(), (0, 0)])[1]
        == spanning_forest([*expected, (0, 0)])[1]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    same_id_duplicate = (6, generate_text("shared id") + " again", "en", "a")
    duplicates = [
        (50, generate_text("no id").upper(), "en", "a"),
        (None, LONG_TEXT, "en", "a"),
        same_id_duplicate,
    ]
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS + duplicates))
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and conflicting_columns_preserved(
        rows
    )
    assert row_multiset(row[:1] for row in rows) == row_multiset(
        zip([1, 2, 3, 4, 5, 6, 6, 50, None, 7, -8])
    )
    assert {row[:4] for row in rows} <= {*EDGE_CASE_ROWS, *duplicates}


@pytest.mark.parametrize("operator", [find_near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


def test_near_duplicate_query_matches_brute_force(spark, corpus_folder, corpus):
    expected = brute_force_duplicate_groups(list(corpus.index), corpus["text"], 3, 0.85)
    assert row_multiset(
        queries.near_duplicate_groups(spark, corpus_folder)
    ) == row_multiset(expected)
