"""Test fitted sampling rates against the token targets and a closed-form solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tradeloom.llm import queries
from tradeloom.llm.corpus import LANGUAGE_WEIGHTS, fit_language_mixture
from tradeloom.llm.domains import train_classifier
from tradeloom.llm.mixing import (
    assign_rates,
    fit_mixture,
    resample,
    validate_mixture_targets,
)

LANGUAGES = ["en"] * 7 + ["de"] * 2 + ["fr"]
MONOLINGUAL_ROWS = [
    (i, generate_text(i, 40 + i % 50, lang), lang, "a")
    for i, lang in enumerate(LANGUAGES * 20)
]
MIXED_LANGUAGE_ROWS = [
    (1000 + i, f"{generate_text(i, 30)} {generate_text(i, 30, 'de')}", None, "a")
    for i in range(60)
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark, MONOLINGUAL_ROWS + MIXED_LANGUAGE_ROWS)


@pytest.fixture(scope="module")
def classifier(docs):
    labels = docs.select("doc_id", F.col("lang").alias("domain"))
    return train_classifier(
        docs, labels, ["en", "de", "never seen", "fr"], max_examples=100
    )


def token_shares(rates_df):
    return np.stack(rates_df["posteriors"]) * rates_df["n_tokens"].to_numpy()[:, None]


def test_classifier_identifies_monolingual_and_mixed_language_texts(docs, classifier):
    assert classifier.domains == ("en", "de", "fr")
    for lang, (_, posteriors) in docs.select("lang", classifier.membership()).collect():
        if lang:
            assert posteriors[classifier.domains.index(lang)] > 0.95
        else:
            assert min(posteriors[:2]) > 0.02 > posteriors[2]


def test_rates_meet_targets_with_minimal_deviation_from_one(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"en": 5, "de": 3, "fr": 2}, total_tokens=12_000
    )
    rates_df = assign_rates(docs, mixture).toPandas()
    shares = token_shares(rates_df)
    posteriors = np.stack(rates_df["posteriors"])
    targets = np.array([6000, 3600, 2400])
    assert rates_df["rate"] @ shares == pytest.approx(targets, rel=1e-3)
    assert list(mixture.expected_tokens.values()) == pytest.approx(targets, rel=1e-3)

    closed_form_rates = 1 + posteriors @ np.linalg.solve(
        shares.T @ posteriors, targets - shares.sum(axis=0)
    )
    assert rates_df["rate"].to_numpy() == pytest.approx(closed_form_rates, abs=2e-3)
    assert (abs(rates_df["copies"] - rates_df["rate"]) < 1).all()
    assert rates_df["copies"] @ shares == pytest.approx(targets, rel=0.2)


def test_rates_are_clipped_to_bounds_for_infeasible_targets(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"fr": 1}, max_rate=2, tolerance=1e-2)
    rates = assign_rates(docs, mixture).toPandas().groupby("lang")["rate"]
    assert rates.min()["fr"] == rates.max()["fr"] == 2
    assert 0 <= rates.min()["en"] <= rates.max()["en"] < 0.05
    assert mixture.expected_tokens["fr"] < mixture.target_tokens["fr"]
    with pytest.raises(ValueError, match="misses its weights.*fr gets"):
        validate_mixture_targets(mixture)


def test_low_resource_language_reaches_target_share_of_token_budget(spark):
    languages = ["en"] * 62 + ["de", "fr"] * 18 + ["es"] * 2
    rows = [
        (i, generate_text(i, 100, lang), lang, "a")
        for i, lang in enumerate(languages * 2)
    ]
    skewed_df = make_documents(spark, rows)
    mixture = fit_language_mixture(
        skewed_df, skewed_df.select("doc_id", F.lit(1).alias("quality"))
    )
    rates = assign_rates(skewed_df, mixture).toPandas().groupby("lang")["rate"]
    assert dict(rates.sum() / len(rows)) == pytest.approx(LANGUAGE_WEIGHTS, abs=5e-3)


def test_language_classifier_trains_on_all_trusted_documents(spark):
    languages = ["en"] * 8001 + ["de"] * 3002
    texts = {lang: generate_text(1, 10, lang) for lang in ("en", "de")}
    large_df = make_documents(
        spark, [(i, texts[lang], lang, "a") for i, lang in enumerate(languages)]
    )
    mixture = fit_language_mixture(
        large_df, large_df.select("doc_id", F.lit(1).alias("quality"))
    )
    word_counts = np.array(
        [languages.count(lang) * len(text.split()) for lang, text in texts.items()]
    )
    assert np.exp(mixture.classifier.log_priors) == pytest.approx(
        word_counts / word_counts.sum(), rel=1e-9
    )


def test_fit_mixture_raises_when_not_converged(docs, classifier):
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_mixture(docs, classifier, {"en": 1, "de": 1}, max_steps=1)


def test_resample_emits_assigned_copies_of_edge_case_rows(spark, classifier):
    edge_case_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + MONOLINGUAL_ROWS[:20])
    )
    mixture = fit_mixture(
        edge_case_df, classifier, {"en": 1}, total_tokens=90_000, tolerance=1e-2
    )
    rate_rows = assign_rates(edge_case_df, mixture).collect()
    resampled_df = resample(edge_case_df, mixture)
    assert row_multiset(row[:4] for row in rate_rows) == row_multiset(
        EDGE_CASE_ROWS + MONOLINGUAL_ROWS[:20]
    ) and conflicting_columns_preserved(rate_rows)
    assert resampled_df.columns == edge_case_df.columns
    assert row_multiset(resampled_df) == row_multiset(
        row[: len(edge_case_df.columns)] for row in rate_rows for _ in range(row.copies)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "unlabelled"])
def test_resample_is_noop_without_labelled_examples(spark, rows):
    df = make_documents(spark, rows)
    labels = df.select("doc_id", F.lit(None).cast("string").alias("domain"))
    mixture = fit_mixture(df, train_classifier(df, labels, ["en"]), {"en": 1})
    assert row_multiset(resample(df, mixture)) == row_multiset(rows)


def test_empty_input_with_trained_classifier_returns_no_rows(spark, classifier):
    empty_df = make_documents(spark, [])
    assert (
        assign_rates(empty_df, fit_mixture(empty_df, classifier, {"en": 1})).collect()
        == []
    )


def test_mixing_rates_query_matches_language_weights(spark, corpus_folder, corpus):
    rates_df = (
        queries.mixing_rates(spark, corpus_folder)
        .toPandas()
        .join(corpus["lang"], "doc_id")
    )
    assert (rates_df["domain"] == rates_df["lang"]).mean() > 0.9
    for lang, weight in LANGUAGE_WEIGHTS.items():
        tokens = rates_df["rate"] * rates_df["n_tokens"] * rates_df[f"p_{lang}"]
        assert tokens.sum() / rates_df["n_tokens"].sum() == pytest.approx(
            weight, abs=1e-3
        )
