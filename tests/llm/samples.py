"""Sample documents for tests. All text is synthetic."""

import random
from itertools import product

from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int, toxic int"

_SYLLABLES = {
    "en": ("th", "er", "on", "an", "ing", "re"),
    "de": ("sch", "ung", "keit", "ä", "zu", "pf"),
    "fr": ("eau", "é", "oi", "que", "aux", "ç"),
    "es": ("ción", "ñ", "os", "rr", "ado", "í"),
}
WORDS = {
    lang: ["".join(parts) for parts in product(syllables, repeat=3)]
    for lang, syllables in _SYLLABLES.items()
}
_FREQUENCIES = [1 / rank for rank in range(1, len(WORDS["en"]) + 1)]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row key keys count digest node group rank first found fields carried partly drawn units "
    "text_hash threshold n_shingles start end a.b `odd`"
).split()


def generate_text(seed, n_words=80, lang="en"):
    """Generate text by sampling words from a synthetic language with a Zipf distribution."""
    return " ".join(random.Random(seed).choices(WORDS[lang], _FREQUENCIES, k=n_words))


LONG_TEXT = "\n".join(generate_text(f"long {line}", 30) for line in range(2000))

EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\r\n\v\f ", "en", "a"),
    (4, "One", None, "a"),
    (5, generate_text("repeated row"), "en", None),
    (5, generate_text("repeated row"), "en", None),
    (6, generate_text("shared id"), "en", "a"),
    (6, generate_text("shared id too"), "en", "a"),
    (None, generate_text("no id"), "en", "a"),
    (None, None, None, None),
    (7, "É\u00a0é 𝔘\x00😀\x1c\u2003中文", "xx", "a"),
    (-8, LONG_TEXT, "en", "a"),
]


def make_documents(spark, rows):
    """Create a documents DataFrame from row tuples, or from texts with their index as the ID."""
    records = [
        row if isinstance(row, tuple) else (i, row, "en", "a")
        for i, row in enumerate(rows)
    ]
    return make_df(spark, records, DOCUMENTS).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("untouched")))


def conflicting_columns_preserved(rows):
    return all(row[name] == "untouched" for row in rows for name in CONFLICTING_COLUMNS)


def generate_nonrepeating_texts(count):
    """Generate texts of 1,000 synthetic words each, with almost no repeated trigrams."""
    words = [f"word{i}" for i in range(2000)]
    return [
        " ".join(random.Random(seed).choices(words, k=1000)) for seed in range(count)
    ]
