"""Test the hidden Markov model against brute-force path enumeration and on held-out text."""

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import make_df, physical_plan
from tests.llm import literal
from tests.llm.memory import peak_bytes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tradeloom.llm import queries
from tradeloom.llm.hidden_markov import HiddenMarkovModel, aggregate_expected_counts
from tradeloom.llm.likelihood import score_likelihood
from tradeloom.llm.vector_table import COMPONENT
from tradeloom.llm.word_counts import (
    SYMBOL_DTYPE,
    TokenCounts,
    split_counts_into_digits,
    rare_token_totals,
)
from tradeloom.sources.scratch import CHECKPOINT_SETTING

STATES = 3
_RNG = np.random.default_rng(1)
MODEL = HiddenMarkovModel(
    _RNG.dirichlet(np.ones(STATES), STATES + 1), _RNG.dirichlet(np.ones(4), STATES).T
)
SEQUENCES = [[0], [1, 3, 2, 2, 0, 1], [], [2, 2], [3, 0, 1, 1], [2, 2]]


def make_sequences_df(spark, sequences):
    rows = [(np.array(sequence, SYMBOL_DTYPE).tobytes(),) for sequence in sequences]
    return make_df(spark, rows, "symbols binary").coalesce(2)


def enumerate_state_paths(sequence):
    """Yield each state path's steps and the joint probability of that path and the sequence."""
    for path in product(range(STATES), repeat=len(sequence)):
        steps = list(zip((STATES, *path), path, sequence))
        yield steps, math.prod(
            MODEL.transitions[a, b] * MODEL.emissions[s, b] for a, b, s in steps
        )


def test_forward_algorithm_matches_path_enumeration(spark):
    actual = (
        make_sequences_df(spark, SEQUENCES)
        .select(MODEL.log10_likelihood("symbols"))
        .collect()
    )
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    assert [row[0] for row in actual] == pytest.approx(expected)


def test_long_sequence_does_not_underflow(spark):
    uniform_model = HiddenMarkovModel(MODEL.transitions, np.full((4, STATES), 0.25))
    actual = (
        make_sequences_df(spark, [[1, 2] * 20_000])
        .select(uniform_model.log10_likelihood("symbols"))
        .first()
    )
    assert actual[0] == pytest.approx(40_000 * math.log10(0.25))


@pytest.mark.parametrize("chance", [1.0, 1e-3, 1e-60, 1e-250])
def test_low_probability_symbols_do_not_underflow_between_rescalings(chance):
    model = HiddenMarkovModel(MODEL.transitions, np.full((1, STATES), chance))
    lengths = np.array([700, 333, 2])
    scores = model.score(
        pa.array([np.zeros(length, SYMBOL_DTYPE).tobytes() for length in lengths])
    )
    assert scores.to_numpy() == pytest.approx(lengths * math.log10(chance))
    counts = model.expected_counts(
        np.zeros(700, SYMBOL_DTYPE), np.zeros(3, int), lengths
    )
    assert [counts[:-1].sum(), counts[-1].sum()] == pytest.approx([lengths.sum()] * 2)


def test_training_keeps_one_copy_of_state_probabilities_in_memory():
    symbols = np.zeros(200_000, SYMBOL_DTYPE)
    starts = np.arange(0, 200_000, 100)
    peak = peak_bytes(MODEL.expected_counts, symbols, starts, np.full(len(starts), 100))
    assert peak < 1.5 * len(symbols) * STATES * 8


@pytest.mark.parametrize("segment_length", [4, 100])
def test_counts_aggregated_across_partitions_match_path_enumeration(
    spark, segment_length
):
    expected = np.zeros((STATES + 1 + 4, STATES))
    for sequence in SEQUENCES:
        for start in range(0, len(sequence), segment_length):
            weighted_paths = list(
                enumerate_state_paths(sequence[start : start + segment_length])
            )
            total = sum(prob for _, prob in weighted_paths)
            for steps, prob in weighted_paths:
                for prev_state, state, symbol in steps:
                    expected[[prev_state, STATES + 1 + symbol], state] += prob / total
    assert aggregate_expected_counts(
        make_sequences_df(spark, SEQUENCES), MODEL, segment_length
    ) == pytest.approx(expected)


def expected_unigram_rows(rows, is_held_out):
    def tokenize(text):
        return [*literal.words(text, lower=True), " end"]

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score


def assert_unigram_columns(actual, expected):
    def sort_key(row):
        return str(row[:5]), row[5]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert row[:5] == expected_row[:5] and row[5] == pytest.approx(
            expected_row[5], rel=1e-10
        )


@pytest.mark.parametrize("frequent_tokens", [0, 20, 60_000])
def test_single_state_model_matches_unigram_counts_and_scores_on_edge_cases(
    spark, frequent_tokens
):
    rows = [*EDGE_CASE_ROWS, (9, generate_text(9, lang="de") + " ONE", "de", "a")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = score_likelihood(
        docs, F.col("doc_id") >= 6, 1, 1, frequent_tokens
    ).collect()
    expected = expected_unigram_rows(
        [row[:2] for row in rows], lambda doc_id: (doc_id or 0) >= 6
    )
    assert_unigram_columns(actual, expected)
    assert [row.score for row in actual] == pytest.approx(
        [row.base_score for row in actual]
    )


def test_rare_token_join_matches_broadcast_scores(spark, monkeypatch):
    monkeypatch.setattr("tradeloom.llm.vector_table._SHARD_KEYS", 500)
    texts = [
        generate_text(i, 60, lang)
        for i, lang in enumerate(["en", "de", "fr"] * 15 + ["es"])
    ]
    docs = make_documents(spark, texts)
    held_out = F.col("doc_id") >= 39
    join_scores, broadcast_scores = (
        dict(
            score_likelihood(docs, held_out, 4, 2, frequent_tokens, 25)
            .select("doc_id", "score")
            .collect()
        )
        for frequent_tokens in (5, 60_000)
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-6)


def test_batching_preserves_scores_with_one_worker_per_task_and_one_vector_table_retained(
    spark, monkeypatch, setting, tmp_path
):
    texts = [
        generate_text(i, 60, lang) for i, lang in enumerate(["en", "de", "fr"] * 15)
    ]
    docs = make_documents(spark, texts)
    held_out = F.col("doc_id") >= 25

    def compute_scores(frequent_tokens):
        scored_df = score_likelihood(docs, held_out, 4, 2, frequent_tokens, 25)
        return dict(scored_df.select("doc_id", "score").collect())

    def record_plan_and_write(writer, path):
        stages.extend(physical_plan(writer._df).split("Exchange"))
        original_write(writer, path)

    broadcast_scores = compute_scores(60_000)
    stages = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    monkeypatch.setattr("tradeloom.llm.vector_table._SHARD_KEYS", 200)
    monkeypatch.setattr("tradeloom.llm.word_counts._BLOCK_TOKENS", 200)
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(CHECKPOINT_SETTING, str(tmp_path))

    assert compute_scores(5) == pytest.approx(broadcast_scores, rel=1e-6)
    assert (
        max(stage.count("InArrow") + stage.count("ArrowEval") for stage in stages) == 1
    )
    vector_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "vectors" in pq.read_schema(path).names
    ]
    assert len({path.parent for path in vector_files}) == 1


def test_partition_count_scales_with_corpus_without_exploding_tokens(
    spark, monkeypatch
):
    def record_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    monkeypatch.setattr("tradeloom.llm.vector_table._TASK_TOKENS", 40, raising=False)
    for n_docs, expected_partitions in [(30, "3"), (60, "5")]:
        plans.clear()
        docs = make_documents(spark, [f"word{i} word{i // 2}" for i in range(n_docs)])
        plans.append(physical_plan(score_likelihood(docs, None, 2, 1, 1)))
        partition_counts = re.findall(
            r"hashpartitioning\((?:address|block)#\w+, (\d+)\)", "".join(plans)
        )
        assert set(partition_counts) == {
            expected_partitions
        } and "explode" not in "".join(plans)


def test_block_spanning_arrow_batches_handles_duplicate_token_lookups(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [(i, f"shared words and word{i}", "en", "a") for i in range(6)]
    actual = score_likelihood(
        make_documents(spark, rows).coalesce(1), None, 1, 1, 1
    ).collect()
    assert_unigram_columns(
        actual, expected_unigram_rows([row[:2] for row in rows], lambda doc_id: False)
    )
    assert [row.score for row in actual] == pytest.approx(
        [row.base_score for row in actual]
    )


def test_counts_beyond_single_precision_stay_exact(spark):
    counts = [0, 1, 2**24 + 1, 2**40 + 2**10 + 1]
    df = make_df(spark, list(enumerate(counts)), "key long, count long")
    digits = np.array(
        sorted(split_counts_into_digits(TokenCounts(df, None, 0, 0)).collect()),
        COMPONENT,
    )
    log_counts, n_known = rare_token_totals(digits[:, 1:], np.arange(len(counts) + 1))
    assert log_counts == pytest.approx(
        [math.log10(count + 1) for count in counts], rel=1e-14
    )
    assert n_known.tolist() == [0, 1, 1, 1]


@pytest.mark.parametrize("rows", [[], ["all held out"]])
def test_handles_empty_training_set(spark, rows):
    actual = score_likelihood(
        make_documents(spark, rows), F.lit(True), passes=1
    ).collect()
    assert [row[2:] for row in actual] == [pytest.approx((4, 0, 0, 0, 0))] * len(rows)


def test_likelihood_query_outperforms_unigram_model_on_held_out_text(
    spark, corpus_folder, corpus
):
    actual = queries.text_likelihoods(spark, corpus_folder).collect()
    rows = list(corpus["text"].items())
    assert_unigram_columns(
        actual,
        expected_unigram_rows(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2),
    )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in actual if row.held_out
    ]
    assert np.median(gains) > 0.1 and np.mean(np.greater(gains, 0)) > 0.85
