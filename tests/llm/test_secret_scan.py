"""Test secret scanning against a pure Python reference. All credentials here are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tests.helpers import row_multiset, physical_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tradeloom.llm import queries
from tradeloom.llm.secret_scan import CHARACTER_CLASSES, redact_secrets, scan_secrets

ACCESS_KEY = "AKIA" + "A1" * 8
RANDOM_KEY = "x7Kq2Lm9Zp4Vb8Nc3Rt6Yw1J"
ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = [
    "assign",
    "access",
    "hex",
    *[char_class.kind for char_class in CHARACTER_CLASSES],
]


def find_pattern_matches(text):
    rules = [(ASSIGN, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    for kind, (pattern, group, min_length) in zip(KINDS, rules):
        yield from (
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[group]) >= min_length
        )


def find_high_entropy_spans(text):
    for char_class in CHARACTER_CLASSES:
        width, covered = char_class.window, bytearray(len(text))
        for match in re.finditer(
            f"(?=([{re.escape(char_class.alphabet)}]{{{width}}}))", text
        ):
            entropy = -sum(
                n / width * math.log2(n / width) for n in Counter(match[1]).values()
            )
            if entropy >= char_class.min_bits - 1e-9:
                covered[match.start() : match.start() + width] = b"x" * width
        yield from ((char_class.kind, *m.span()) for m in re.finditer(b"x+", covered))


def sort_findings(findings):
    return sorted(findings, key=lambda span: (span[1], KINDS.index(span[0])))


def test_findings_match_brute_force_scan(spark):
    rng = random.Random(1)
    fragments = [
        *"token = : ' \" Secret API_KEY paſſword abcdefg AKIA 😀 é 0123456789abcdef".split(),
        *[
            " ",
            "\n",
            "a" * 25,
            ACCESS_KEY,
            RANDOM_KEY,
            RANDOM_KEY.upper(),
            "9f3b7c1e5d",
        ],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += [
        "token=secret: abcdefghij",
        "AKIA" + "B" * 11,
        "AKIA" + "B" * 12,
        "f" * 31,
        "f" * 32,
    ]
    texts += [
        "é passwd=12345678 " * 3000,
        "".join(rng.choices("abcXYZ0189+/QRSTuvw", k=20_000)),
    ]
    rows = [*EDGE_CASE_ROWS, *[(0, text, None, None) for text in texts]]
    actual = scan_secrets(
        with_conflicting_columns(make_documents(spark, rows)), allowed=()
    ).collect()
    assert row_multiset(row[:4] for row in actual) == row_multiset(
        rows
    ) and conflicting_columns_preserved(actual)
    for row in actual:
        assert row.secrets == sort_findings(
            [
                *find_pattern_matches(row.text or ""),
                *find_high_entropy_spans(row.text or ""),
            ]
        )
    assert {span.kind for row in actual for span in row.secrets} == set(KINDS)


def test_allowlist_suppresses_entropy_findings_but_not_pattern_matches(spark):
    benign_texts = [
        "thequickbrownfoxjumpsoverlazydogs",
        "getBufferedImageWithProxyLock",
        "src/main/java/org/quickly-fixed_v/2024",
        "3f2b8c1d-9e47-4a60-b5d8-7c1e0f6a9b23",
        f"{RANDOM_KEY}EXAMPLE",
        "quick-brown-fox-jumps-" * 5000,
    ]
    docs = make_documents(spark, [*benign_texts, "token=EXAMPLE-value", RANDOM_KEY])
    detected_kinds = [
        [span.kind for span in row.secrets] for row in scan_secrets(docs).collect()
    ]
    assert detected_kinds == [[]] * len(benign_texts) + [["assign"], ["entropy_base64"]]
    assert scan_secrets(docs, allowed=()).first().secrets


def test_redaction_masks_overlapping_findings_once(spark):
    text_with_secrets = f"😀 token: '{'0f' * 20}' and {ACCESS_KEY}\n{RANDOM_KEY}"
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (9, text_with_secrets, "en", "a")])
    )
    actual = redact_secrets(docs, "#").collect()
    assert row_multiset(row[:4] for row in actual) == row_multiset(
        [*EDGE_CASE_ROWS, (9, "😀 #' and #\n#", "en", "a")]
    )
    assert conflicting_columns_preserved(actual)


@pytest.mark.parametrize("operator", [scan_secrets, redact_secrets])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


def test_query_lists_findings_without_python_udfs_or_shuffle(
    spark, corpus_folder, corpus
):
    result_df = queries.secret_findings(spark, corpus_folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == list(corpus.index)
    for row in rows:
        base_findings = sort_findings(find_pattern_matches(corpus["text"][row.doc_id]))
        serialized_spans = [":".join(map(str, span)) for span in base_findings]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in base_findings) for kind in KINDS[:3]
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(base_findings)
