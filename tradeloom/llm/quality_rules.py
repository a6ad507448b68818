"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol ratios differ between German and English, or between a code forum
and a newspaper. Each signal is therefore sketched per language and source, and a document is
rejected when it falls outside its group's interquartile range (IQR) fences. Unlike a percentile
cutoff, these fences remove nothing from a group that has no outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays, quantile_sketch
from tradeloom.llm.rows import join_to_docs, text_hash
from tradeloom.llm.words import Words, is_continuation, map_blocks
from tradeloom.operators.frames import join_null_safe
from tradeloom.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_GROUP_KEYS = ("lang", "source")
_REPEAT_WIDTH = 3
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two `COUNT_COLUMNS`, flagged when too high or, if `two_sided`, also too low.

    `min_spread` is a floor on the IQR, which can otherwise collapse, for example when the signal
    is exactly 0 for most documents.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.25, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.01),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.02),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules.

    Each signal's fences lie `reach` times the IQR beyond its quartiles. A group with fewer than
    `min_group_size` documents falls back to the merged sketches of its language, or of the whole
    corpus if the language is also too small. `min_words` and `max_repeat_percent` (the percentage
    of repeated words) are hard limits that apply to every group.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    reach: float = 3.0
    min_group_size: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `source`, `COUNT_COLUMNS` and three result columns.

    `base_failed` flags too few words (including null or empty texts) or too many repeated words.
    `outliers` lists the signals outside the fences of the document's group; fences are inclusive.
    `kept` is true if both checks pass. A null language or source is treated as a regular group,
    and duplicate rows are all counted and returned.
    """
    return _apply_thresholds(materialize(compute_quality_counts(docs)), thresholds)


def filter_by_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that `apply_quality_rules` keeps, unchanged and including duplicates."""
    join_keys = {name: F.col(name) for name in ("doc_id", *_GROUP_KEYS)} | {
        "text_hash": text_hash()
    }
    quality_counts = materialize(
        compute_quality_counts(
            docs, [key.alias(name) for name, key in join_keys.items()]
        )
    )
    rejected_keys = (
        _apply_thresholds(quality_counts, thresholds)
        .where(~F.col("kept"))
        .select(*join_keys)
        .distinct()
    )
    return join_to_docs(docs, rejected_keys, join_keys, "left_anti")


def compute_quality_counts(
    docs: DataFrame, passthrough_cols: Sequence[Column | str] = ("doc_id", *_GROUP_KEYS)
) -> DataFrame:
    """Compute `COUNT_COLUMNS` for each document and return them alongside `passthrough_cols`.

    `word_chars` counts the code points in words, `n_symbols` the characters `#*$%&|<>`, and
    `n_capitals` the letters A to Z. A line is counted only if it contains a word, and is a
    duplicate if it equals an earlier line. `n_repeat_words` counts the words covered by trigrams
    that occur more than once in the document.
    """
    counts = map_blocks(
        "text",
        _count_text_features,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    return (
        docs.select(*passthrough_cols, counts.alias("counts"))
        .select("*", "counts.*")
        .drop("counts")
    )


def fit_fences(
    quality_counts: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute `fences` per language and source: a map from signal to `low` and `high` bounds."""
    signals = thresholds.signals
    iqr_multiplier = thresholds.reach
    min_group_size = thresholds.min_group_size
    signal_map = F.create_map(
        *[expr for signal in signals for expr in (F.lit(signal.name), signal.value)]
    )
    signal_values = quality_counts.select(
        *_GROUP_KEYS, F.explode(signal_map).alias("signal", "value")
    )
    sketches = materialize(
        quantile_sketch.sketch(signal_values, ["signal", *_GROUP_KEYS], "value")
    )

    def compute_quartiles(output_col: str, keys: list[str], min_size: int) -> DataFrame:
        merged = quantile_sketch.merge(sketches, keys)
        quartiles = quantile_sketch.quantiles(
            merged, keys, {"lower": 0.25, "upper": 0.75}
        )
        quartiles_or_null = F.when(
            F.col("count") >= min_size, F.struct("lower", "upper")
        )
        return quartiles.select(*keys, quartiles_or_null.alias(output_col))

    group_quartiles = compute_quartiles("own", ["signal", *_GROUP_KEYS], min_group_size)
    language_quartiles = compute_quartiles(
        "of_language", ["signal", "lang"], min_group_size
    )
    group_quartiles = join_null_safe(
        group_quartiles, language_quartiles, ["signal", "lang"], "inner"
    )
    group_quartiles = group_quartiles.join(
        compute_quartiles("of_corpus", ["signal"], 0), "signal"
    )

    effective_quartiles = F.coalesce("own", "of_language", "of_corpus")

    def build_fence(signal: QualitySignal) -> Column:
        margin = iqr_multiplier * F.greatest(
            effective_quartiles["upper"] - effective_quartiles["lower"],
            F.lit(signal.min_spread),
        )
        low = effective_quartiles["lower"] - margin if signal.two_sided else F.lit(0.0)
        fence = F.struct(
            low.alias("low"), (effective_quartiles["upper"] + margin).alias("high")
        )
        return F.when(F.col("signal") == signal.name, fence)

    entry = F.struct("signal", F.coalesce(*map(build_fence, signals)))
    return group_quartiles.groupBy(*_GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(entry)).alias("fences")
    )


def _apply_thresholds(
    quality_counts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    fences = materialize(fit_fences(quality_counts, thresholds))

    def flag_outlier(signal: QualitySignal) -> Column:
        fence = F.col("fences")[signal.name]
        is_outlier = (signal.value < fence["low"]) | (signal.value > fence["high"])
        return F.when(is_outlier, F.lit(signal.name))

    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    result_cols = {
        "base_failed": (n_words < thresholds.min_words) | is_repetitive,
        "outliers": F.array_compact(F.array(*map(flag_outlier, thresholds.signals))),
    }
    evaluated = (
        join_null_safe(quality_counts, fences, _GROUP_KEYS, "left")
        .withColumns(result_cols)
        .drop("fences")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def _count_text_features(texts: pa.Array) -> pa.Array:
    words = Words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return arrays.segment_counts(mask, words.text_offsets)

    word_bytes = arrays.segment_sums(words.ends - words.starts, words.offsets)
    line_hashes, line_offsets = _line_hashes(words)
    return arrays.as_struct(
        n_words=words.counts,
        word_chars=word_bytes - count_bytes(is_continuation(words.data)),
        n_symbols=count_bytes(_IS_SYMBOL[words.data]),
        n_dup_lines=arrays.segment_counts(
            _text_scoped_hashes(line_hashes, line_offsets).duplicated(), line_offsets
        ),
        n_repeat_words=arrays.segment_counts(_in_repeated_window(words), words.offsets),
        n_lines=np.diff(line_offsets),
        n_capitals=count_bytes((words.data >= ord("A")) & (words.data <= ord("Z"))),
    )


def _text_scoped_hashes(hashes: np.ndarray, offsets: np.ndarray) -> pd.Index:
    """Combine each hash with its text index so that values match only within the same text."""
    return pd.Index(arrays.chain_hash(arrays.segment_ids(offsets), hashes))


def _line_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each line that contains a word and the per-text offsets."""
    line_boundaries = np.union1d(
        np.flatnonzero(words.data == ord("\n")) + 1, words.text_offsets
    )
    has_word = np.diff(np.searchsorted(words.starts, line_boundaries)) > 0
    starts = line_boundaries[:-1][has_word]
    ends = line_boundaries[1:][has_word]
    ends = ends - (words.data[ends - 1] == ord("\n"))
    return arrays.hash_slices(words.data, starts, ends), np.searchsorted(
        starts, words.text_offsets
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    hashes, window_starts, offsets = words.windows(_REPEAT_WIDTH)
    repeated_starts = window_starts[
        _text_scoped_hashes(hashes, offsets).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return is_repeated
