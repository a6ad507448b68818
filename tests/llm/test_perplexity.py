"""Test the n-gram model against a reference implementation and the filter on held-out labels."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from tests.helpers import row_multiset, make_df
from tests.llm import literal
from tests.llm.memory import peak_bytes
from tests.llm.samples import (
    LABELS,
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    make_documents,
    generate_text,
    generate_nonrepeating_texts,
    with_conflicting_columns,
)
from tradeloom.llm import kneser_ney, ngram_shards
from tradeloom.llm.corpus import read_table
from tradeloom.llm.ngram_shards import END, Shard, sum_ngram_counts
from tradeloom.llm.perplexity_filter import (
    PerplexityCutoff,
    evaluate_perplexity,
    filter_by_perplexity,
    train_on_trusted,
)
from tradeloom.llm.rows import text_digest
from tradeloom.sources import scratch

TRUSTED_TEXTS = [
    *[generate_text(seed, 12 * seed) for seed in range(12)],
    "One",
    "one TWO",
    None,
]


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney (Chen and Goodman)."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[length] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(n[k] for k in range(1, 5)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[length] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = (
            [" begin"] * (self.order - 1) + literal.words(text, lower=True) + [" end"]
        )
        return literal.runs(tokens, self.order)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        next_counts = self.followers.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not next_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in next_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def score(self, text):
        ngram_counts = Counter(self.grams(text))
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )

    def seen(self, text):
        return sum(
            ngram[-1] in self.followers.get(ngram[:-1], ())
            for ngram in self.grams(text)
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(TRUSTED_TEXTS, 3)
    for context in [(" begin", " begin"), ("ththth", "ththth"), ("never", "seen")]:
        words = [*model.followers[()], " unknown"]
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "hot_sizes"), [(1, [5]), (3, [0, 10_000]), (4, [40])]
)
def test_scores_match_reference_across_hot_ngram_limits(spark, order, hot_sizes):
    model = kneser_ney.train(make_documents(spark, TRUSTED_TEXTS), order)
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order)
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + TRUSTED_TEXTS)
    )
    for max_hot_ngrams in hot_sizes:
        actual = kneser_ney.score(
            docs, model, ["doc_id", "text"], max_hot_ngrams
        ).collect()
        assert row_multiset(row[:2] for row in actual) == row_multiset(
            docs.select("doc_id", "text")
        )
        for row in actual:
            n_tokens = len(literal.words(row.text)) + 1
            score = reference.score(row.text)
            expected = (
                n_tokens,
                score,
                10 ** (-score / n_tokens),
                reference.seen(row.text),
            )
            assert row[2:] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    ("order", "hot_words"), [(1, 3), (2, 3), (3, 0), (3, 7), (4, 7)]
)
def test_scores_match_reference_regardless_of_partitioning(
    spark, monkeypatch, order, hot_words
):
    monkeypatch.setattr(kneser_ney, "_SHARD_TOKENS", 100)
    monkeypatch.setattr(kneser_ney, "_LANE_WINDOWS", 100)
    monkeypatch.setattr(kneser_ney, "_WAVES", 2)
    monkeypatch.setattr(kneser_ney, "_LEAST_WAVE_WINDOWS", 1)
    model = kneser_ney.train(make_documents(spark, TRUSTED_TEXTS), order, hot_words)
    texts = [
        *TRUSTED_TEXTS,
        *[generate_text(seed, 40) for seed in (50, 51, 51)],
        "two Zanzibar one",
        "",
    ]
    actual = kneser_ney.score(
        make_documents(spark, texts), model, ["text"], 5
    ).collect()
    assert len(model.waves) == 2 and Counter(row.text for row in actual) == Counter(
        texts
    )
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order)
    for row in actual:
        expected = (
            len(reference.grams(row.text)),
            reference.score(row.text),
            reference.seen(row.text),
        )
        assert (*row[1:3], row.n_seen) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("waves", [1, 3])
def test_scoring_emits_one_row_per_text_regardless_of_wave_count(
    spark, monkeypatch, prose_model, waves
):
    monkeypatch.setattr(kneser_ney, "_WAVES", waves)
    monkeypatch.setattr(kneser_ney, "_LEAST_WAVE_WINDOWS", 1)
    original_apply = GroupedData.applyInArrow
    captured_dfs = []

    def apply_and_capture(*args):
        captured_dfs.append(original_apply(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_and_capture)
    texts = [generate_text(seed) for seed in range(100, 130)]
    kneser_ney.score(make_documents(spark, texts), prose_model, max_hot_ngrams=5)
    assert sum(df.count() for df in captured_dfs if "digest" in df.columns) == len(
        texts
    )


def test_scores_match_reference_when_rows_change_partition_between_waves(
    spark, monkeypatch
):
    model = kneser_ney.train(make_documents(spark, TRUSTED_TEXTS))
    reference = ReferenceKneserNey(TRUSTED_TEXTS, 3)
    monkeypatch.setattr(kneser_ney, "_WAVES", 3)
    monkeypatch.setattr(kneser_ney, "_LEAST_WAVE_WINDOWS", 1)
    original_weigh = kneser_ney._weigh
    partition_counts = [2, 2, 5]
    stable_texts = [generate_text(50), generate_text(51), generate_text(51), None]
    shuffled_texts = [
        *TRUSTED_TEXTS,
        generate_text(50),
        generate_text(52),
        generate_text(52),
        "",
    ]

    def with_digests(texts):
        return make_documents(spark, texts).select(
            text_digest().alias("digest"), "text"
        )

    def repartition_and_weigh(_, *args):
        repartitioned_df = with_digests(shuffled_texts).repartition(
            partition_counts.pop()
        )
        return original_weigh(with_digests(stable_texts).union(repartitioned_df), *args)

    monkeypatch.setattr(kneser_ney, "_weigh", repartition_and_weigh)
    actual = kneser_ney.score(
        make_documents(spark, stable_texts + shuffled_texts), model, ["text"], 5
    ).collect()
    assert not partition_counts and Counter(row.text for row in actual) == Counter(
        stable_texts + shuffled_texts
    )
    for row in actual:
        expected = (
            len(reference.grams(row.text)),
            reference.score(row.text),
            reference.seen(row.text),
        )
        assert (*row[1:3], row.n_seen) == pytest.approx(expected, rel=1e-9)


def test_training_writes_less_than_twice_the_input_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    texts = generate_nonrepeating_texts(200)
    kneser_ney.train(make_documents(spark, texts))
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < 2 * sum(map(len, texts))


def test_full_shard_peak_memory_is_under_four_times_counts_size(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(kneser_ney, "_WAVES", 1)
    setting("spark.sql.shuffle.partitions", "1")
    texts = generate_nonrepeating_texts(500)
    model = kneser_ney.train(make_documents(spark, texts))
    sharding = model.weighting.sharding
    windows, _ = sharding.windows(pa.array(texts), slice(0, 1))
    ngram_counts = sum_ngram_counts(windows[:, windows[-2] != END])
    assert sharding.shards == 1
    assert (
        peak_bytes(Shard, model.weighting, model.counts.toArrow())
        < 4 * ngram_counts.nbytes
    )
    assert peak_bytes(sharding.deal, ngram_counts) < 4 * ngram_counts.nbytes


@pytest.mark.parametrize(("order", "hot_words"), [(1, 3), (2, 3), (3, 7), (4, 7)])
def test_scores_match_reference_with_multipart_shards(
    spark, monkeypatch, order, hot_words
):
    monkeypatch.setattr(ngram_shards, "_PART_ROWS", 5)
    model = kneser_ney.train(make_documents(spark, TRUSTED_TEXTS), order, hot_words)
    texts = [*TRUSTED_TEXTS, generate_text(50), "two Zanzibar one"]
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order)
    actual = kneser_ney.score(
        make_documents(spark, texts), model, ["text"], 5
    ).collect()
    assert Counter(row.text for row in actual) == Counter(texts)
    for row in actual:
        expected = reference.score(row.text), reference.seen(row.text)
        assert (row.log10_probability, row.n_seen) == pytest.approx(expected, rel=1e-9)


def test_drops_high_perplexity_documents_per_language(spark):
    fluent = [
        (doc_id, generate_text(doc_id), "en" if doc_id % 2 else None, "a")
        for doc_id in range(10, 70)
    ]
    garbled = generate_text(1).replace(" ", "$ ")
    junk = [(11, garbled, "en", "a"), (None, garbled, None, "a")]
    tied = [(80, generate_text(0, lang="de"), "de", "a")] * 12
    labels = [(doc_id, 1, None) for doc_id in range(10, 30, 2)] + [
        (10, 1, 0),
        (None, 1, 0),
        (11, None, 0),
    ]
    docs = with_conflicting_columns(make_documents(spark, fluent + junk + tied))
    filtered_df = filter_by_perplexity(
        docs, train_on_trusted(docs, make_df(spark, labels, LABELS))
    )
    rows = filtered_df.collect()
    assert row_multiset(row[:4] for row in rows) == row_multiset(fluent + tied)
    assert filtered_df.columns == docs.columns and conflicting_columns_preserved(rows)


def test_trains_on_all_trusted_documents(spark):
    texts = [f"word{i}" for i in range(2500)]
    labels = make_df(spark, [(doc_id, 1, 0) for doc_id in range(len(texts))], LABELS)
    model = train_on_trusted(
        make_documents(spark, [*texts, "unlabelled"]), labels, order=1
    )
    assert row_multiset(model.table.select("count")) == {
        (1,): len(texts),
        (len(texts),): 1,
    }


@pytest.fixture(scope="module")
def prose_model(spark):
    return kneser_ney.train(
        make_documents(spark, [generate_text(seed, 200) for seed in range(20)])
    )


def test_drops_only_junk_regardless_of_junk_ratio(spark, prose_model):
    clean = [generate_text(seed) for seed in range(100, 140)]
    junk = [text.replace(" ", "$ ") for text in clean]
    training_text = generate_text(0, 200)
    texts_by_lang = {
        "spotless": clean,
        "short with a rare word": [*clean, "Zanzibar"],
        "two fifths junk": clean + junk[:27],
        "copies of junk": clean + junk[:1] * 400,
        "near copies of trusted": clean
        + junk[:3]
        + [f"{training_text} {i}" for i in range(400)],
        "only trusted": [training_text],
    }
    rows = [
        (doc_id, text, lang, "a")
        for lang in texts_by_lang
        for doc_id, text in enumerate(texts_by_lang[lang])
    ]
    filtered_df = filter_by_perplexity(make_documents(spark, rows), prose_model)
    assert row_multiset(filtered_df) == row_multiset(
        row for row in rows if row[1] not in junk
    )


def test_short_text_passes_with_one_rare_word_but_fails_with_all_unknown_words(
    spark, prose_model
):
    # The corrupted words are synthetic test data.
    junk = [" ".join(f"th{i}###" for i in range(n_words)) for n_words in range(2, 6)]
    clean = [
        *[generate_text(seed) for seed in range(100, 140)],
        "Zanzibar",
        "ththth Zanzibar",
    ]
    verdicts = evaluate_perplexity(
        make_documents(spark, junk + clean), prose_model
    ).collect()
    rejected = {row.doc_id: row for row in verdicts if not row.kept}
    assert sorted(rejected) == list(range(len(junk)))
    assert rejected[0].threshold == pytest.approx(rejected[0].perplexity, rel=1e-5)


def test_cutoff_without_margin_drops_fixed_fraction(spark, prose_model):
    texts = [
        generate_text(100, 200).replace(" ", "$ ", 20 * step) for step in range(10)
    ]
    verdicts_df = evaluate_perplexity(
        make_documents(spark, texts), prose_model, PerplexityCutoff(0.7, margin=1)
    )
    assert dict(verdicts_df.select("doc_id", "kept").collect()) == {
        doc_id: doc_id < 7 for doc_id in range(10)
    }


@pytest.mark.parametrize("wrong", [{"quantile": 0}, {"quantile": 1.5}, {"margin": 0.5}])
def test_rejects_invalid_cutoff(wrong):
    with pytest.raises(ValueError):
        PerplexityCutoff(**wrong)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "untrusted"])
def test_keeps_all_rows_without_trusted_text(spark, rows):
    labels = make_df(spark, [(5, 1, 0), (5, 0, 0), (6, 1, 1), (7, None, None)], LABELS)
    docs = make_documents(spark, rows)
    assert row_multiset(
        filter_by_perplexity(docs, train_on_trusted(docs, labels))
    ) == row_multiset(rows)


def test_keeps_held_out_prose_and_drops_most_junk(spark, corpus_folder, corpus):
    docs, labels = (
        read_table(spark, corpus_folder, name) for name in ("documents", "labels")
    )
    verdicts_df = evaluate_perplexity(
        docs, train_on_trusted(docs, labels.where("doc_id % 3 > 0"))
    )
    labelled_verdicts = corpus[["quality"]].join(
        verdicts_df.toPandas().set_index("doc_id")
    )
    assert (
        labelled_verdicts.query("quality == 1 & doc_id % 3 == 0")["kept"].mean() >= 0.98
    )
    assert labelled_verdicts.query("quality == 0")["kept"].mean() <= 0.3
