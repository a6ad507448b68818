"""Finding credentials by their shape and by their entropy, with SQL functions only.

Every text is scanned in place: there is no shuffle and no Python on the executors. Null and empty
texts hold no secrets, and every row, repeated or not, gets its own result.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import spans
from tradeloom.llm.rows import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose matches are secrets if one of its groups is long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet, and the entropy in bits per character from which a window looks random."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

_DIGITS = "0123456789"
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# About nineteen in twenty random windows of each alphabet reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", _DIGITS + "ABCDEFabcdef", 20, 3.0),
    CharacterClass("entropy_base36", _DIGITS + _UPPERCASE, 20, 3.5),
    CharacterClass(
        "entropy_base64", _DIGITS + _UPPERCASE + _UPPERCASE.lower() + "+/_-", 20, 3.8
    ),
)

# Candidates that look random but aren't secret: words and numbers joined into a name or a path,
# UUIDs, and placeholders.
ALLOWLIST_PATTERNS = (
    r"^[+/_-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[a-z]|[A-Z]++|[0-9]++)(?:[+/_-]++|$))++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|0123456789|abcdefghij",
)

# Logarithms are kept as multiples of this fraction, so that sliding never accumulates an error.
_FIXED_POINT_UNIT = 2.0**-32


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add `secrets`, each text's findings; see `secret_spans`."""
    return docs.withColumn(
        "secrets", find_secret_spans(text_or_empty(), shapes, classes, allowed)
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Replace each finding in `text` by a mask, and overlapping ones by a single mask.

    All rows stay, and a text without findings is unchanged, even a null one.
    """
    found = spans.let(
        find_secret_spans(text_or_empty(), shapes, classes, allowed), spans.union
    )
    return docs.withColumn("text", spans.replace(F.col("text"), found, mask))


def find_secret_spans(
    text: Column,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """The `kind`, `start` and `end` of all findings, by start and then by kind as listed.

    Kinds are searched independently, so their findings can overlap. A candidate of a class is a
    longest run of its alphabet, and its findings are the unions of its windows of high entropy. A
    candidate in which an `allowed` pattern occurs is passed over; shapes are never suppressed.
    """
    found = [_find_pattern_spans(text, shape) for shape in shapes]
    found += [_find_entropy_spans(text, characters, allowed) for characters in classes]
    kinds = F.lit([detector.kind for detector in (*shapes, *classes)])

    def ranked(group: Column, rank: int) -> Column:
        return F.transform(
            group,
            lambda span: _struct(
                start=span["start"], rank=F.lit(rank), end=span["end"]
            ),
        )

    def named(span: Column) -> Column:
        return _struct(kind=kinds[span["rank"]], start=span["start"], end=span["end"])

    together = F.concat(*[ranked(group, rank) for rank, group in enumerate(found)])
    return F.transform(F.sort_array(together), named)


def _find_pattern_spans(text: Column, shape: SecretPattern) -> Column:
    def long_enough(match: Column) -> Column:
        group = F.regexp_extract(match["value"], shape.pattern, shape.group)
        return F.length(group if shape.group else match["value"]) >= shape.min_length

    return F.filter(spans.find_matches(text, shape.pattern), long_enough)


def _find_entropy_spans(
    text: Column, characters: CharacterClass, allowed: Sequence[str]
) -> Column:
    candidates = spans.find_matches(
        text, f"[{re.escape(characters.alphabet)}]{{{characters.window},}}"
    )
    if allowed:
        any_allowed = "|".join(f"(?:{pattern})" for pattern in allowed)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["value"].rlike(any_allowed)
        )

    def scan(candidate: Column) -> Column:
        letters = F.split(candidate["value"], "")
        numbers = F.transform(
            letters, lambda one: F.position(one, F.lit(characters.alphabet)) - 1
        )
        return spans.let(
            numbers,
            lambda symbols: _scan_entropy_windows(
                symbols, candidate["start"], characters
            ),
        )

    return F.flatten(F.transform(candidates, scan))


def _scan_entropy_windows(
    symbols: Column, origin: Column, characters: CharacterClass
) -> Column:
    """Move the window over one candidate, with one symbol entering and one leaving at each step.

    The entropy of a window of w symbols is log2(w) - mass / w, where the mass is the sum of
    c * log2(c) over the symbols' counts. A step changes two counts, and so two terms of the mass.
    """
    width = characters.window
    terms = [
        round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
        for count in range(width + 2)
    ]
    rise_from = F.lit([after - before for before, after in pairwise(terms)]).cast(
        "array<long>"
    )
    max_mass = (
        round(width * (math.log2(width) - characters.min_bits) / _FIXED_POINT_UNIT)
        + width
    )

    def all_spans(state: Column) -> Column:
        latest = F.array(_struct(start=state["start"], end=state["end"]))
        return F.when(state["end"] < 0, state["done"]).otherwise(
            F.concat(state["done"], latest)
        )

    def step(state: Column, at: Column) -> Column:
        entering = symbols[at]
        leaving = F.get(symbols, at - width)
        counts = F.transform(
            state["counts"],
            lambda count, symbol: (
                count
                + (symbol == entering).cast("int")
                - symbol.eqNullSafe(leaving).cast("int")
            ),
        )
        gained = rise_from[state["counts"][entering]]
        lost = F.coalesce(
            F.get(rise_from, F.get(state["counts"], leaving) - 1), F.lit(0)
        )
        mass = state["mass"] + F.when(entering == leaving, 0).otherwise(gained - lost)

        end = origin + at + 1
        looks_random = (at + 1 >= width) & (mass <= max_mass)
        opens_span = looks_random & (end - width > state["end"])
        return _struct(
            counts=counts,
            mass=mass,
            start=F.when(opens_span, end - width).otherwise(state["start"]),
            end=F.when(looks_random, end).otherwise(state["end"]),
            done=F.when(opens_span, all_spans(state)).otherwise(state["done"]),
        )

    empty_window = _struct(
        counts=F.array_repeat(F.lit(0), len(characters.alphabet)),
        mass=F.lit(0).cast("long"),
        start=F.lit(-1),
        end=F.lit(-1),
        done=F.array().cast("array<struct<start: int, end: int>>"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(symbols) - 1), empty_window, step, all_spans
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
