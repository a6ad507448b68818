"""End-to-end pipeline tests that check the output each stage passes to the next."""

import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import row_multiset, make_df
from tests.llm import literal
from tests.llm.memory import peak_bytes
from tests.llm.samples import (
    LABELS,
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tradeloom.llm.corpus import LANGUAGE_WEIGHTS, TOKENIZER_FILE, read_table
from tradeloom.llm.pretokens import Pretokenizer
from tradeloom.sources.scratch import materialize

# Fake credential for testing.
SECRET = "password=not-a-real-one"


def write_corpus(spark, folder, rows, labels):
    docs = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    languages = (["en"] * 7 + ["de", "fr", "es"]) * 30
    clean = [
        (doc_id, generate_text(doc_id, 100, lang), lang, "a")
        for doc_id, lang in enumerate(languages)
    ]
    clean[0] = (0, f"{clean[0][1]} {SECRET}", "en", "a")
    near_duplicates = [
        (1000 + doc_id, f"{text} ththth", lang, "b")
        for doc_id, text, lang, _ in clean[:20]
    ]
    junk = [
        (2000 + doc_id, text.replace(" ", "# "), lang, "c")
        for doc_id, text, lang, _ in clean[:30]
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(150)]
    folder = write_corpus(spark, tmp_path, clean + near_duplicates + junk, labels)

    docs = read_table(spark, folder, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, folder, "documents").dtypes
        docs = materialize(stage(spark, docs, folder))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    source_counts = Counter(row.source for row in filtered)
    assert source_counts == {"a": 300, "b": 20}
    assert row_multiset(deduplicated) == row_multiset(
        row for row in filtered if row.source == "a"
    )
    masked = {
        row.doc_id: row.text.replace(SECRET, "[REDACTED]") for row in deduplicated
    }
    assert {row.doc_id: row.text for row in redacted} == masked and masked[0].endswith(
        "]"
    )
    assert all(row.n_chars == len(row.text) for row in redacted)

    assert set(mixed) <= set(redacted)
    token_counts = Counter(row.lang for row in mixed for _ in literal.words(row.text))
    token_fractions = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert token_fractions == pytest.approx(LANGUAGE_WEIGHTS, abs=0.04)

    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = row_multiset(
        (row.doc_id, *reference_tokenizer.encode(row.text).ids) for row in mixed
    )
    assert row_multiset((row.doc_id, *row.token_ids) for row in encoded) == expected


def test_quality_stage_trains_on_all_trusted_documents(spark, tmp_path):
    common = [generate_text(seed, 30) for seed in range(3100)]
    # Each synthetic text has low perplexity only if it was in the training set.
    jargon = [
        " ".join(f"term{doc_id}x{position}" for position in range(30))
        for doc_id in range(30)
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(3000)]
    folder = write_corpus(spark, tmp_path, jargon + common, labels)
    filtered_df = corpus_pipeline.filter_quality(
        spark, read_table(spark, folder, "documents"), folder
    )
    assert filtered_df.where(F.col("doc_id") < len(jargon)).count() == len(jargon)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage):
    folder = write_corpus(
        spark, tmp_path, EDGE_CASE_ROWS, [(5, 1, None), (1, 1, 0), (None, None, None)]
    )
    docs = read_table(spark, folder, "documents")
    rows = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder).collect()
    expected = row_multiset(
        row[:1]
        for row in (set(EDGE_CASE_ROWS) if stage == "near_dedup" else EDGE_CASE_ROWS)
    )
    assert row_multiset(
        row[:1] for row in rows
    ) == expected and conflicting_columns_preserved(rows)


@pytest.mark.parametrize("stage", ["mixing", "bpe_encoding"])
def test_limits_arrow_batch_size_for_long_texts(spark, tmp_path, stage):
    @F.arrow_udf("string")
    def check_batch_size(texts: pa.Array) -> pa.Array:
        if texts.nbytes > 5 << 20:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return texts

    folder = write_corpus(spark, tmp_path, [generate_text(0, 10_000)], [(0, 1, 0)])
    replicated_df = read_table(spark, folder, "documents").withColumn(
        "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(99)))
    )
    docs = materialize(replicated_df).withColumn("text", check_batch_size("text"))
    assert (
        len(dict(corpus_pipeline.STAGES)[stage](spark, docs, folder).toArrow()) == 100
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_pretokenizer_peak_memory_is_under_six_times_input_size():
    texts = pa.array([generate_text(0, 300)] * 1000)
    words, offsets = Pretokenizer().cut(texts)
    assert b"".join(words.to_pylist()).decode() == "".join(texts.to_pylist())
    assert offsets.tolist() == list(range(0, 300_001, 300))
    assert peak_bytes(Pretokenizer().cut, texts) < 6 * texts.nbytes


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    corpus_pipeline.main([write_corpus(spark, tmp_path, [], []), f"{tmp_path}/tokens"])
    result_df = spark.read.parquet(f"{tmp_path}/tokens")
    assert (
        result_df.columns[-2:] == ["token_ids", "n_tokens"]
        and result_df.collect() == []
    )
