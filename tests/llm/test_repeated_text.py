"""Test text deduplication against a sequential reference and on injected duplicate passages."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset
from tests.llm import literal
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tradeloom.llm import queries
from tradeloom.llm.repeated_text import DedupUnitConfig, remove_repeats


def remove_spans(text, spans):
    boundaries = [0, *[offset for span in spans for offset in span], len(text)]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def covered_positions(spans):
    return set().union(*[range(*span) for span in spans])


def find_repeated_passages(text, length, seen_hashes):
    """Yield the span of each previously seen word n-gram, adding every hash to `seen_hashes`."""
    word_spans = [word.span() for word in re.finditer(r"[^ \t-\r]+", text)]
    for i, ngram in enumerate(literal.runs(literal.words(text, lower=True), length)):
        if hash(ngram) in seen_hashes:
            yield word_spans[i][0], word_spans[i + length - 1][1]
        seen_hashes.add(hash(ngram))


def split_lines(text):
    """Yield each non-blank line's lowercased words and its span, including trailing whitespace."""
    for line in re.finditer(r"[^ \t-\r][^\n]*[ \t-\r]*", text):
        yield tuple(literal.words(line[0], lower=True)), line.span()


@pytest.mark.parametrize("paragraphs", [False, True])
def test_keeps_only_first_occurrence_of_each_line_or_paragraph(spark, paragraphs):
    rng = random.Random(1)
    fragments = ["a", "A", "é", "😀", " ", " ", "\t", "\n", "\r\n", "\n\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    gap_pattern = r"[ \t\r]*\n?[ \t\r]*" if paragraphs else r"[ \t\r]*"
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        removed_spans = []
        for unit in re.finditer(rf"\S(?:{gap_pattern}\S)*\s*", text):
            words = tuple(literal.words(unit[0], lower=True))
            if words in seen:
                removed_spans.append(unit.span())
            seen.add(words)
        expected.append((doc_id, remove_spans(text, removed_spans)))

    actual = remove_repeats(
        make_documents(spark, texts), DedupUnitConfig(paragraphs, 2, None)
    ).collect()
    assert row_multiset(row[:2] for row in actual) == row_multiset(expected)
    assert all(
        row.text == remove_spans(texts[row.doc_id], row.removed) for row in actual
    )


def test_deduplicates_short_lines_by_corpus_frequency(spark):
    # Synthetic test data.
    boilerplate = {
        "Shared under the invented open licence.": 2,
        "Back to top": 3,
        "Menu": 8,
    }
    incidental_repeats = {"So it was.": 2, "Yes.": 7}
    texts, expected = [], []
    for line, count in (boilerplate | incidental_repeats).items():
        for occurrence in range(count):
            unique_text = f"{generate_text(len(texts), 30)}\n"
            texts.append(unique_text + line)
            expected.append(
                unique_text
                if occurrence and line in boilerplate
                else unique_text + line
            )
    result_df = remove_repeats(make_documents(spark, texts)).select("doc_id", "text")
    assert row_multiset(result_df) == row_multiset(enumerate(expected))


def test_removes_duplicate_passage_regardless_of_offset_or_line_wrapping(spark):
    rng = random.Random(2)
    passage = [f"pé{i}" for i in range(51)]

    def make_text_with_passage(seed):
        wrapped = "".join(word + rng.choice("   \n") for word in passage)
        return f"{generate_text(seed, seed)} before{seed} {wrapped}after{seed} {generate_text(-seed - 100, 30)}"

    texts = [
        *map(make_text_with_passage, range(40)),
        *[generate_text(seed) for seed in range(500, 540)],
    ]
    for row in remove_repeats(make_documents(spark, texts)).collect():
        removed_words = [
            word
            for start, end in row.removed
            for word in texts[row.doc_id][start:end].split()
        ]
        assert (
            removed_words == passage
            if 0 < row.doc_id < 40
            else row.text == texts[row.doc_id]
        )


@pytest.mark.parametrize("length", [1, 9, 50])
def test_removed_spans_cover_exactly_the_repeated_passages(spark, length):
    rng = random.Random(length)
    source_words = rng.choices(["a", "é", "😀"], k=12 * length)

    def concat_random_slices():
        starts = rng.choices(range(len(source_words)), k=rng.randrange(4))
        return [
            word
            for start in starts
            for word in source_words[start : start + rng.randrange(3 * length)]
        ]

    word_lists = [
        *[concat_random_slices() for _ in range(60)],
        ["x"] * 200,
        ["x", "y", "z"] * 70,
    ]
    texts = [
        "".join(word + rng.choice("  \n") for word in words) for words in word_lists
    ]
    result_df = remove_repeats(
        make_documents(spark, texts),
        DedupUnitConfig(min_words=1000, passage_words=length),
    )
    spans_by_doc = dict(result_df.select("doc_id", "removed").collect())
    seen_hashes = set()
    for doc_id, text in enumerate(texts):
        assert covered_positions(spans_by_doc[doc_id]) == covered_positions(
            find_repeated_passages(text, length, seen_hashes)
        )


def test_keeps_repeats_just_below_minimum_passage_length(spark):
    texts = [
        f"{generate_text(i, 30)} before{i} {generate_text(99, 49)} after{i}"
        for i in range(20)
    ]
    result_df = remove_repeats(make_documents(spark, texts)).select("doc_id", "text")
    assert row_multiset(result_df) == row_multiset(enumerate(texts))


def test_rejects_zero_passage_length():
    with pytest.raises(ValueError):
        DedupUnitConfig(passage_words=0)


def test_orders_duplicates_by_rank_then_id_with_nulls_last(spark):
    text = generate_text(1)
    rows = [
        (doc_id, text, "en", source)
        for doc_id, source in [(1, None), (2, "b"), (3, "a"), (None, "a")]
    ]
    result_df = remove_repeats(make_documents(spark, rows), rank=F.col("source"))
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "",
        2: "",
        3: text,
        None: "",
    }


def test_removes_only_duplicate_text_from_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_ROWS, (9, f"😀 new\n{LONG_TEXT}\nend", "en", "a")]
        )
    )
    actual = remove_repeats(docs.withColumn("removed", F.lit(0))).collect()
    assert row_multiset(row[:4] for row in actual) == row_multiset(
        [*EDGE_CASE_ROWS, (9, "😀 new\nend", "en", "a")]
    )
    assert [row.removed for row in actual if row.removed] == [[(6, 7 + len(LONG_TEXT))]]
    assert conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_query_removes_all_repeated_passages_and_keeps_unique_text(
    spark, corpus_folder, corpus
):
    result_df = queries.texts_without_repeats(spark, corpus_folder)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    hashes_by_width = {20: set(), 50: set()}
    seen_passages = set()
    seen_lines = set()
    line_counts = Counter(
        words for text in corpus["text"] for words, _ in split_lines(text)
    )
    for doc_id, text in corpus["text"].items():
        has_repeats = {}
        for width, seen_hashes in hashes_by_width.items():
            ngrams = literal.runs(literal.words(text, lower=True), width)
            previous_count = len(seen_hashes)
            seen_hashes.update(map(hash, ngrams))
            has_repeats[width] = len(seen_hashes) - previous_count < len(ngrams)
        row = rows_by_id[doc_id]
        expected_spans = []
        for words, span in split_lines(text):
            if words in seen_lines and line_counts[words] * len(words) >= 8:
                expected_spans.append(span)
            seen_lines.add(words)
        assert (
            has_repeats[50]
            <= (row.n_removed > 0)
            <= (has_repeats[20] or bool(expected_spans))
        )
        expected_spans += find_repeated_passages(text, 50, seen_passages)
        removed_spans = [
            tuple(map(int, span)) for span in re.findall(r"(\d+):(\d+)", row.removed)
        ]
        assert covered_positions(removed_spans) == covered_positions(expected_spans)
        assert row.text == remove_spans(text, removed_spans)
        assert row.removed_chars == len(text) - len(row.text)
