"""Corpus-wide deduplication of lines, paragraphs and passages.

Texts are split into units, each unit is normalised and hashed, and the digests are grouped across
the corpus. The first occurrence of each is kept, and the others are removed from their texts.

A passage pasted into the middle of a line changes that line's digest, so every word n-gram of
passage length is a unit too. Shuffling one digest per word would cost several times the corpus
size. Two steps avoid this without changing the result:

1. A passage's *anchor* is its minimizer: the lowest hash among its n-grams of half its length.
   Consecutive passages with the same anchor form an *anchor run*, which is hashed as one unit. A
   run with a unique anchor contains no duplicates, and one that occurred earlier is removed whole.
2. Where different runs share an anchor, as at the ends of a pasted passage or around an edit, the
   first occurrence of each is expanded into its individual passages.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays, spans
from tradeloom.llm.rows import join_to_docs, join_aggregate, text_hash
from tradeloom.llm.words import Words, is_continuation, map_blocks
from tradeloom.sources.scratch import materialize


@dataclass(frozen=True)
class DedupUnitConfig:
    """Settings for splitting texts into units, which are compared by ASCII-lowercased words.

    Units are lines or, with `paragraphs`, blocks separated by blank lines, of any length. Short
    units can recur by chance in original writing, so duplicates are removed only when all
    occurrences in the corpus total at least `min_words` words. By default that takes two
    occurrences of a four-word line, or eight of a single word; a value of 2 removes every duplicate.

    Every n-gram of `passage_words` words is also a unit, regardless of line breaks, so a duplicate
    passage at least that long is removed in full. None disables passage deduplication.
    """

    paragraphs: bool = False
    min_words: int = 8
    passage_words: int | None = 50

    def __post_init__(self):
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("a passage needs at least one word")


class _UnitSpans(NamedTuple):
    """Each unit's first word index, exclusive stop word index, end byte offset and anchor.

    `tolerated` is the maximum number of occurrences in the corpus before duplicates are removed.
    """

    firsts: np.ndarray
    stops: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    tolerated: np.ndarray


def remove_repeats(
    docs: DataFrame,
    config: DedupUnitConfig = DedupUnitConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate units from `text` and list them in `removed`, keeping all rows.

    `removed` holds disjoint `start` and `end` offsets into the original text; a line's span includes
    its trailing whitespace. Occurrences are ordered by `rank`, if given, then by id (nulls last),
    text hash and position, so duplicates within a single text are removed too. Rows with equal rank,
    id and text count as one document and get the same result. A null text or one without duplicates
    is unchanged, and a text consisting only of duplicates has all its words removed.
    """
    keys = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    if rank is not None:
        keys = {"rank": rank, **keys}

    key_cols = [key.alias(name) for name, key in keys.items()]
    units_col = _extract_hashed_units(
        "text", lambda words: _line_and_anchor_runs(words, config)
    )
    units = materialize(
        docs.select(*key_cols, units_col.alias("units")).select(
            *keys, F.inline("units")
        )
    )
    candidates = materialize(_filter_by_anchor(units, F.count("*") > 1))
    flagged = materialize(_flag_duplicates(candidates, keys, ["anchor", "digest"]))
    duplicates = flagged.where("later").select(*keys, "start", "end")

    if config.passage_words:
        variants = _filter_by_anchor(
            flagged.where(~F.col("later")), F.count_distinct("digest") > 1
        )
        passages = materialize(
            _expand_to_passages(variants, docs, keys, config.passage_words)
        )
        duplicate_passages = _flag_duplicates(passages, keys, ["digest"]).where("later")
        duplicates = duplicates.union(duplicate_passages.select(*keys, "start", "end"))

    removed = spans.let(F.sort_array("spans"), spans.union).alias("removed")
    removed_spans = materialize(_spans_by_text(duplicates, keys).select(*keys, removed))
    annotated = join_to_docs(docs, removed_spans, keys, "left")
    annotated = annotated.withColumn("removed", F.coalesce("removed", F.array()))
    return annotated.withColumn(
        "text", spans.replace(F.col("text"), F.col("removed"), "")
    )


def _filter_by_anchor(units: DataFrame, having: Column) -> DataFrame:
    """Keep the units whose anchor group satisfies the aggregate condition `having`."""
    matching_anchors = (
        units.groupBy("anchor").agg(having.alias("chosen")).where("chosen")
    )
    return join_aggregate(
        units, matching_anchors.select("anchor"), "anchor", "left_semi"
    )


def _flag_duplicates(
    units: DataFrame, keys: Iterable[str], dedup_keys: list[str]
) -> DataFrame:
    """Flag as `later` all but the first unit of each `dedup_keys` group larger than `tolerated`."""
    sort_cols = [
        col for name in keys for col in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    sort_key = F.struct(*sort_cols, "start")
    exceeds_limit = (F.count("*") > F.min("tolerated")).alias("too_many")
    groups = units.groupBy(*dedup_keys).agg(
        F.min(sort_key).alias("first"), exceeds_limit
    )
    joined = join_aggregate(
        units, groups.where("too_many").drop("too_many"), dedup_keys, "left"
    )
    is_duplicate = F.col("first").isNotNull() & (sort_key != F.col("first"))
    return joined.withColumn("later", is_duplicate).drop("first")


def _spans_by_text(units: DataFrame, keys: Iterable[str]) -> DataFrame:
    return units.groupBy(*keys).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _expand_to_passages(
    anchor_runs: DataFrame,
    docs: DataFrame,
    keys: Mapping[str, Column],
    passage_words: int,
) -> DataFrame:
    """Expand anchor runs into individual passages, re-reading their words from the source texts."""
    keyed_docs = docs.select(*[key.alias(name) for name, key in keys.items()], "text")
    run_spans = materialize(_spans_by_text(anchor_runs, keys))
    texts = join_to_docs(
        keyed_docs, run_spans, {name: F.col(name) for name in keys}, "inner"
    )
    substrings = F.zip_with(
        "spans",
        spans.extract(F.col("text"), F.col("spans")),
        lambda span, substring: F.struct(
            span["start"].alias("origin"), substring.alias("piece")
        ),
    )
    units_col = _extract_hashed_units(
        "piece", lambda words: _ngram_runs(words, passage_words)
    ).alias("units")
    offsets = [
        (F.col("origin") + F.col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return (
        texts.select(*keys, F.inline(substrings))
        .select(*keys, "origin", units_col)
        .select(*keys, "origin", F.inline("units"))
        .select(*keys, "digest", "tolerated", *offsets)
    )


def _extract_hashed_units(
    column: str, split_units: Callable[[Words], _UnitSpans]
) -> Column:
    """Return each text's units with their anchors, digests and code point offsets."""

    def hash_block(texts: pa.Array) -> pa.Array:
        words = Words(texts, lower=True)
        return _hash_units(words, split_units(words))

    return_type = "array<struct<anchor: long, digest: binary, tolerated: int, start: int, end: int>>"
    return map_blocks(column, hash_block, return_type)


def _hash_units(words: Words, runs: _UnitSpans) -> pa.Array:
    offsets = np.searchsorted(runs.firsts, words.offsets)
    text_starts = words.text_offsets[arrays.segment_ids(offsets)]
    continuations = np.flatnonzero(is_continuation(words.data))

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        skipped = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, text_starts
        )
        return (byte_offsets - text_starts - skipped).astype(np.int32)

    hashes = memoryview(words.hashes)
    bounds = zip(runs.firsts.tolist(), runs.stops.tolist())
    digests = [xxhash.xxh3_128_digest(hashes[first:stop]) for first, stop in bounds]
    units = arrays.as_struct(
        anchor=runs.anchors,
        digest=pa.array(digests, pa.binary()),
        tolerated=runs.tolerated.astype(np.int32),
        start=to_code_point_offsets(words.starts[runs.firsts]),
        end=to_code_point_offsets(runs.ends),
    )
    return arrays.as_lists(units, offsets)


def _line_and_anchor_runs(words: Words, config: DedupUnitConfig) -> _UnitSpans:
    lines = _line_runs(words, 2 if config.paragraphs else 1, config.min_words)
    if not config.passage_words or words.counts.max() < config.passage_words:
        return lines
    combined = _UnitSpans(
        *map(np.concatenate, zip(lines, _anchor_runs(words, config.passage_words)))
    )
    order = np.argsort(combined.firsts, kind="stable")
    return _UnitSpans(*[field[order] for field in combined])


def _line_runs(words: Words, min_newlines: int, min_words: int) -> _UnitSpans:
    """Split on at least `min_newlines` line breaks. A run's anchor is the sum of its word hashes."""
    next_word_indices = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    positions, counts = np.unique(next_word_indices, return_counts=True)
    boundaries = np.union1d(positions[counts >= min_newlines], words.offsets)
    firsts, stops = boundaries[:-1], boundaries[1:]
    text_ends = words.text_offsets[np.searchsorted(words.offsets, firsts, "right")]
    ends = np.minimum(np.append(words.starts, len(words.data))[stops], text_ends)
    max_occurrences = np.maximum((min_words - 1) // (stops - firsts), 1)
    return _UnitSpans(
        firsts,
        stops,
        ends,
        arrays.segment_sums(words.hashes, boundaries),
        max_occurrences,
    )


def _anchor_runs(words: Words, passage_words: int) -> _UnitSpans:
    """Return the maximal runs of consecutive passages that share the same anchor position."""
    ngram_size = passage_words // 2 + 1
    window_size = passage_words - ngram_size + 1
    hashes, first_words, offsets = words.windows(ngram_size)
    passages = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    min_indices = (
        passages + sliding_window_view(hashes, window_size).argmin(axis=1)[passages]
    )
    run_starts = np.flatnonzero(np.diff(min_indices, prepend=-1))
    firsts = first_words[passages[run_starts]]
    stops = firsts + np.diff(run_starts, append=len(min_indices)) - 1 + passage_words
    return _UnitSpans(
        firsts,
        stops,
        words.ends[stops - 1],
        hashes[min_indices[run_starts]],
        np.ones_like(firsts),
    )


def _ngram_runs(words: Words, ngram_size: int) -> _UnitSpans:
    """Return every word n-gram of this size. They are compared by digest only and need no anchor."""
    firsts = arrays.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - ngram_size + 1, 0)
    )
    stops = firsts + ngram_size
    return _UnitSpans(
        firsts,
        stops,
        words.ends[stops - 1],
        np.zeros_like(firsts),
        np.ones_like(firsts),
    )
