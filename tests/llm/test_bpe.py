"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from tests.helpers import row_multiset, make_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tradeloom.llm import arrays, bpe, queries
from tradeloom.llm.corpus import TOKENIZER_FILE, default_vocabulary
from tradeloom.llm.transducer import Transducer, compile_lexicon
from tradeloom.llm.vocabulary import Vocabulary

PIECES = [
    *"' s t re ve m ll d S a é 中 1 ² ٣ ! . 😀 <|endoftext|> <| the".split(),
    *" \n\t\r\x00\x1c\x85\u00a0\u2003\u3000\u0301\u200b",
    "ab" * 30,
    "=" * 70,
]
TEXTS = (
    st.none() | st.text() | st.lists(st.sampled_from(PIECES), max_size=25).map("".join)
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def encoder(spark):
    docs = make_documents(spark, [generate_text(1, 500), "the the the's a 1 ! é"])
    return bpe.build_encoder(docs, default_vocabulary(), lexicon_words=60)


def look_up(transducer, words):
    ids, offsets = transducer.look_up(*arrays.from_binary(pa.array(words, pa.binary())))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def build_transducer(directory, lexicon):
    (directory / "lexicon").write_bytes(compile_lexicon(lexicon))
    return Transducer(directory / "lexicon")


WORDS = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=5).map(bytes)


@settings(deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), min_size=1)), st.lists(WORDS))
def test_transducer_lookup_matches_lexicon(tmp_path_factory, lexicon, extra_words):
    words = [*lexicon, *extra_words]
    actual = look_up(
        build_transducer(tmp_path_factory.mktemp("lexicon"), lexicon), words
    )
    assert actual == [lexicon.get(word, []) for word in words]


def test_transducer_shares_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    lexicon = {a + b: [stems[a], suffixes[b]] for a in stems for b in suffixes}
    assert (
        build_transducer(tmp_path, lexicon).arc_count
        == len("wtb" + "alk" + "ing" + "ed") + 1
    )


def test_lexicon_contains_only_frequent_words(encoder, library):
    lexicon = Transducer(SparkFiles.get(encoder.lexicon_file))
    assert look_up(lexicon, [b" ththth", b" zebra"]) == [
        library.encode(" ththth").ids,
        [],
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_block_matches_reference_tokenizer(encoder, library, texts):
    actual = encoder.encode_block(pa.array(texts, pa.string())).to_pylist()
    assert actual == [library.encode(text or "").ids for text in texts]


def test_edge_case_rows_round_trip(spark, library):
    rows = [
        *EDGE_CASE_ROWS,
        (9, generate_text(2, 8000).replace(" ", ""), "en", "a"),
        (10, " " * 9000, "", ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    docs_encoder = bpe.build_encoder(docs, default_vocabulary())
    actual = bpe.decode(
        bpe.encode(docs, docs_encoder), docs_encoder.vocabulary
    ).collect()
    assert row_multiset(row[:4] for row in actual) == row_multiset(
        rows
    ) and conflicting_columns_preserved(actual)
    for row in actual:
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )
    round_trip_df = bpe.round_trip(docs, docs_encoder).select("packed_ids", "decoded")
    expected = [
        (np.array(row.token_ids, "<u4").tobytes(), row.decoded) for row in actual
    ]
    assert row_multiset(round_trip_df) == row_multiset(expected)


def test_encode_replaces_invalid_utf8_bytes(spark, encoder, library):
    # Synthetic test input that deliberately contains invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    actual = bpe.encode(docs, encoder).select("token_ids").first()
    assert actual.token_ids == library.encode("a\ufffdb").ids


def test_decode_matches_reference_tokenizer(spark, encoder, library):
    id_lists = [
        *np.random.default_rng(1).integers(0, 300, (200, 6)).tolist(),
        [],
        [50256, 99999, 64],
    ]
    df = make_df(
        spark,
        [(ids,) for ids in [*id_lists, None, [64, None, -1]]],
        "token_ids array<int>",
    )
    actual = [row.decoded for row in bpe.decode(df, encoder.vocabulary).collect()]
    assert actual == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_encoder_built_from_empty_input_still_encodes(spark, library):
    empty_df = make_documents(spark, [])
    empty_encoder = bpe.build_encoder(empty_df, default_vocabulary())
    assert (
        bpe.decode(
            bpe.encode(empty_df, empty_encoder), empty_encoder.vocabulary
        ).collect()
        == []
    )
    assert empty_encoder.encode_block(pa.array(["so it is"])).to_pylist() == [
        library.encode("so it is").ids
    ]


def test_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_query_hashes_every_document(spark, corpus_folder, corpus, library):
    def build_expected_row(doc_id, text):
        ids = np.array(library.encode(text).ids, "<u4")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        return doc_id, len(ids), *digests

    actual = queries.token_round_trip(spark, corpus_folder)
    assert row_multiset(actual) == row_multiset(
        build_expected_row(*item) for item in corpus["text"].items()
    )
