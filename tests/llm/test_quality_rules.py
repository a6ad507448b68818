"""Test quality metrics against a pure Python reference and thresholds on injected outliers."""

import random
from collections import Counter

from tests.helpers import row_multiset
from tests.llm import literal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tradeloom.llm import queries
from tradeloom.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    filter_by_quality_rules,
)


def counts(text):
    words, text = literal.words(text), text or ""
    lines = [line for line in text.split("\n") if literal.words(line)]
    trigrams = literal.runs(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum("A" <= character <= "Z" for character in text),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def symbol_heavy_text(seed):
    return generate_text(seed).replace(" ", "** ")


def test_metrics_and_base_verdicts_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aAé#  \n\n\r", k=rng.randrange(40))) for _ in range(300)
    ]
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (0, text, "en", "b")
            for text in [*random_texts, *map(" ".join, boundary_cases)]
        ],
    ]
    actual = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    expected = [
        (doc_id, lang, source, *counts(text)) for doc_id, text, lang, source in rows
    ]
    assert row_multiset(row[:-2] for row in actual) == row_multiset(expected)
    assert all(row.kept == (not row.base_failed and not row.outliers) for row in actual)


def test_computes_outlier_thresholds_per_group(spark):
    baseline_rows = [(seed, generate_text(seed), "en", None) for seed in range(200)]
    baseline_rows += [
        (seed, symbol_heavy_text(seed), "en", "markup") for seed in range(200, 240)
    ]
    baseline_rows += [
        (seed, symbol_heavy_text(seed), None, "markup") for seed in range(240, 280)
    ]
    outlier_candidates = [
        (-1, symbol_heavy_text(0), "en", None),
        (-2, symbol_heavy_text(0), "en", "markup"),
        (-3, symbol_heavy_text(0), "en", "too small, so judged by its language"),
        (-4, symbol_heavy_text(0), None, "too small, so judged by its language"),
    ]
    rejected = (
        apply_quality_rules(make_documents(spark, baseline_rows + outlier_candidates))
        .where("NOT kept")
        .collect()
    )
    assert sorted(row.doc_id for row in rejected) == [-3, -1]
    assert all("symbols" in row.outliers for row in rejected)


def test_filter_returns_passing_rows_unchanged(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (6, symbol_heavy_text(1), "en", "a")])
    )
    actual = filter_by_quality_rules(
        docs, QualityThresholds(reach=10, max_repeat_percent=100)
    ).collect()
    expected = [row for row in EDGE_CASE_ROWS if len(literal.words(row[1])) >= 50]
    assert row_multiset(row[:4] for row in actual) == row_multiset(
        expected
    ) and conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []


def test_query_separates_labelled_junk_from_prose(spark, corpus_folder, corpus):
    labelled_verdicts = (
        queries.quality_verdicts(spark, corpus_folder).toPandas().join(corpus, "doc_id")
    )
    assert labelled_verdicts.query("quality == 1 & ~base_failed")["kept"].mean() >= 0.95
    assert labelled_verdicts.query("quality == 0")["kept"].mean() <= 0.05
