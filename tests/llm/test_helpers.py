"""Test the word, span and quantile sketch helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import row_multiset, make_df
from tests.llm import literal
from tradeloom.llm import quantile_sketch, spans
from tradeloom.llm.words import BLOCK_BYTES, Words, iter_blocks


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAé😀\x00 \t\n\x1c\u00a0", max_size=30), min_size=2)
)
def test_word_splitting_matches_reference_without_hash_collisions(texts):
    actual = Words(pa.array(texts, pa.string())[1:], lower=True)
    expected = [literal.words(text, lower=True) for text in texts[1:]]
    assert actual.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = actual.hashes.tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_iter_blocks_limits_size_without_splitting_texts():
    texts = ["x" * 3 * BLOCK_BYTES, None, *["y" * 1000] * 5000]
    blocks = list(iter_blocks(pa.array(texts)))
    assert [text for block in blocks for text in block.to_pylist()] == texts
    assert (
        len(blocks[0]) == 1 and max(block.nbytes for block in blocks[1:]) <= BLOCK_BYTES
    )


def test_find_and_replace_use_code_point_offsets(spark):
    texts = [
        "",
        "12",
        "😀1é22𝔘",
        "a\r\n1" * 3000,
        "😀" * 1024 + "7" + "é" * 1023,
        "none",
    ]
    df = make_df(spark, [(text,) for text in texts], "text string")
    actual = df.withColumn("spans", spans.find_matches(F.col("text"), "[0-9]+"))
    actual = actual.withColumn("edited", spans.replace(actual.text, actual.spans, "#"))
    for text, matches, edited in actual.collect():
        assert matches == [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", text)
        ]
        assert edited == re.sub("[0-9]+", "#", text)


@pytest.mark.parametrize(
    ("given_spans", "joined"),
    [
        ([], []),
        ([(0, 9), (1, 2), (4, 5), (9, 11), (12, 13), (12, 14)], [(0, 11), (12, 14)]),
    ],
)
def test_union_merges_overlapping_spans(spark, given_spans, joined):
    df = spark.createDataFrame(
        [(given_spans,)], "spans array<struct<start: int, end: int>>"
    )
    assert df.select(spans.union(df.spans)).first()[0] == joined


def test_merged_sketches_match_full_dataset_sketch(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), np.zeros(500))
    rows = [("x", i % 7, float(value)) for i, value in enumerate(values)]
    df = make_df(
        spark, [*rows, ("x", 1, None), ("x", 1, np.nan)], "a string, b int, v double"
    )
    merged = quantile_sketch.merge(quantile_sketch.sketch(df, ["a", "b"], "v"), ["a"])
    assert row_multiset(merged) == row_multiset(quantile_sketch.sketch(df, ["a"], "v"))

    probabilities = {"tenth": 0.1, "median": 0.5, "all": 1.0}
    actual = quantile_sketch.quantiles(merged, ["a"], probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert (
            exact <= actual[name] <= exact * (1 + quantile_sketch.RELATIVE_ERROR) + 1e-8
        )
