"""Partition n-gram counts into shards and compute model weights from them.

A *window* is a token and its preceding words, max(order, 3) tokens in total. Its *pivot* is the
second-to-last word. All windows with the same rare pivot go to one shard. Windows with a frequent
pivot are also partitioned by the preceding word, and that pivot's totals are broadcast. Either
way, a single shard can compute a window's full weight, so each token is sent to a shard once
instead of once per n-gram.

An n-gram's *adjusted count* (`evidence`) is its raw count at the model's highest order. At lower
orders it is the continuation count: the number of distinct words that precede the n-gram.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast

from tradeloom.llm import arrays, bundles
from tradeloom.llm.lookups import HotEntries, KeyBloomFilter
from tradeloom.llm.words import Words

SPECIAL_CODES = UNKNOWN, BEGIN, END = 0, 1, 2
# Tags for stored bundles. WINDOWS and PAIRS rows hold the words, their count, the adjusted count
# of the final bigram, and that of the final word if it is rare. TALLIES rows hold counts of counts:
# an n-gram length, an adjusted count, and the number of n-grams with both.
WINDOWS, PAIRS, TALLIES = 0, 1, 2
# Approximate number of shard rows processed at once. Each needs a few hundred bytes of memory.
_PART_ROWS = 1 << 15
_BEFORE_FACTOR = np.uint64(0xD1342543DE82EF95)
_PLACING_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Sharding:
    """Encodes words and assigns windows to shards.

    Frequent words get small integer codes, while rare words are encoded as their hash.
    """

    order: int
    shards: int
    frequent: HotEntries
    known: KeyBloomFilter

    @property
    def width(self) -> int:
        return max(self.order, 3)

    @property
    def small_codes(self) -> int:
        return len(SPECIAL_CODES) + len(self.frequent)

    def is_rare(self, codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint64) >= self.small_codes

    def look_up(
        self, values: np.ndarray, codes: np.ndarray, default: np.ndarray | int
    ) -> np.ndarray:
        """Look up each code in `values`, falling back to `default` for rare words."""
        return np.where(self.is_rare(codes), default, values.take(codes, mode="clip"))

    def address(self, prev_words: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        return (self._placing(prev_words, pivots) >> 32).view(
            np.int64
        ) * self.shards >> 32

    def parts(self, prev_words: np.ndarray, pivots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield row indices for a shard's sub-partitions, each as self-contained as a shard."""
        n_parts = len(pivots) // _PART_ROWS + 1
        hashes = arrays.mix64(self._placing(prev_words, pivots))
        part_ids = (hashes >> 32).view(np.int64) * n_parts >> 32
        sorted_indices = np.argsort(
            part_ids.astype(np.min_scalar_type(n_parts)), kind="stable"
        )
        offsets = arrays.lengths_to_offsets(np.bincount(part_ids, minlength=n_parts))
        return (sorted_indices[start:end] for start, end in pairwise(offsets))

    def _placing(self, prev_words: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Compute a partition hash with uniformly distributed high bits.

        Uses a cheap multiplicative hash because it is recomputed for every wave of shards.
        """
        hashes = prev_words.view(np.uint64) * _BEFORE_FACTOR
        hashes[self.is_rare(pivots)] = 0
        hashes += pivots.view(np.uint64)
        hashes *= _PLACING_FACTOR
        return hashes

    def windows(
        self, texts: pa.Array, wave: slice, by_ending: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows assigned to the shard range `wave` and the per-text offsets.

        Each text has one window ending at each token, plus a final window whose pivot is the end
        token. With `by_ending`, windows are partitioned as if the last word were the pivot.
        """
        words = Words(texts, lower=True)
        codes = self.frequent.find(words.hashes) + len(SPECIAL_CODES)
        rare_indices = np.flatnonzero(codes < len(SPECIAL_CODES))
        hashes = words.hashes[rare_indices]
        codes[rare_indices] = np.where(self.known.may_hold(hashes), hashes, UNKNOWN)

        offsets = arrays.lengths_to_offsets(words.counts + self.width + 1)
        tokens = np.full(offsets[-1], BEGIN, np.int64)
        is_word = np.ones(offsets[-1], bool)
        is_word[offsets[:-1, None] + np.arange(-2, self.width - 1)] = False
        tokens[is_word] = codes
        tokens[offsets[1:, None] - [2, 1]] = END, UNKNOWN
        key_tokens = (
            tokens[self.width - 2 :] if by_ending else tokens[self.width - 3 : -1]
        )
        shard_ids = self.address(key_tokens[:-1], key_tokens[1:])
        is_selected = (wave.start <= shard_ids) & (shard_ids < wave.stop)
        is_selected[offsets[1:-1, None] - np.arange(1, self.width)] = False
        window_starts = np.flatnonzero(is_selected)
        windows = np.array(
            [tokens[shift:].take(window_starts) for shift in range(self.width)]
        )
        return windows, np.searchsorted(window_starts, offsets)

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Hash each n-gram by its words, independently of the codes assigned to them."""
        hashes = np.concatenate([SPECIAL_CODES, self.frequent["key"]])
        return arrays.hash_tuples(self.look_up(hashes, ngrams, ngrams)[::-1])

    def deal(self, window_counts: np.ndarray) -> pa.Table:
        """Build the bundles to store from all distinct windows ending in one shard's bigrams."""
        suffix_stats = np.empty((3, window_counts.shape[1]), np.int64)
        counts_of_counts = []
        for indices in self.parts(*window_counts[-3:-1]):
            suffix_stats[:, indices], part_counts_of_counts = self._endings(
                window_counts.take(indices, axis=1)
            )
            counts_of_counts += part_counts_of_counts
        window_bundles = self.pack(
            *window_counts[-4:-2], WINDOWS, [*window_counts, *suffix_stats[1:]]
        )

        indices = np.flatnonzero(suffix_stats[0])
        (first, second), suffix_stats = window_counts[-3:-1].take(
            indices, axis=1
        ), suffix_stats.take(indices, axis=1)
        # Bigrams starting with a rare word are weighted in its own shard, so omit its hash here.
        masked_first = np.where(self.is_rare(first), self.small_codes, first)
        bigram_bundles = self.pack(
            first, second, PAIRS, [masked_first, second, *suffix_stats]
        )
        counts_of_counts = np.hstack(counts_of_counts)
        return pa.Table.from_batches(
            [
                window_bundles,
                bigram_bundles,
                bundles.pack(
                    -1,
                    TALLIES,
                    sum_ngram_counts(counts_of_counts[:-1], counts_of_counts[-1]),
                ),
            ]
        )

    def _endings(
        self, window_counts: np.ndarray
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return three columns of suffix statistics for the windows, and their counts of counts.

        The columns are the final bigram's count (set on only one of the windows that share it),
        its adjusted count, and the adjusted count of the final word if that word is rare.
        """
        words = window_counts[:-1]
        counts = window_counts[-1]
        adjusted_by_length = [np.zeros_like(counts)] * self.width
        counts_of_counts = []
        for length in range(1, self.order + 1):
            ngram_ids, indices = distinct(words[-length:])
            adjusted_counts = self.evidence(words, counts, length, ngram_ids)
            if length == 1:
                adjusted_counts *= self.is_rare(words[-1, indices])
            adjusted_by_length[length - 1] = adjusted_counts[ngram_ids]
            values, frequencies = np.unique(
                adjusted_counts[adjusted_counts > 0], return_counts=True
            )
            counts_of_counts.append(
                np.array([np.full_like(values, length), values, frequencies])
            )

        (ngram_ids, indices), bigram_counts = distinct(words[-2:]), np.zeros_like(
            counts
        )
        bigram_counts[indices] = np.bincount(ngram_ids, counts)
        return [
            bigram_counts,
            adjusted_by_length[1],
            adjusted_by_length[0],
        ], counts_of_counts

    def pack(
        self,
        prev_words: np.ndarray,
        pivots: np.ndarray,
        tag: int,
        columns: Sequence[np.ndarray],
    ) -> pa.RecordBatch:
        """Pack rows into per-shard bundles, sorted by pivot for better compression."""
        return bundles.pack(
            self.address(prev_words, pivots), tag, columns, np.argsort(pivots)
        )

    def evidence(
        self, words: np.ndarray, counts: np.ndarray, length: int, ngram_ids: np.ndarray
    ) -> np.ndarray:
        """Compute adjusted counts for the `length`-word suffixes of the given distinct windows.

        `ngram_ids` identifies the suffix of each window.
        """
        if length == self.order:
            return np.bincount(ngram_ids, counts).astype(np.int64)
        return np.bincount(ngram_ids[distinct(words[-length - 1 :])[1]])


class Entries(NamedTuple):
    """Distinct n-grams and the weights they contribute when matched at window slice `place`."""

    place: slice
    grams: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def only(self, mask: np.ndarray) -> "Entries":
        return Entries(
            self.place, *(values.compress(mask, axis=-1) for values in self[1:])
        )


@dataclass(frozen=True)
class Smoothing:
    """Kneser-Ney smoothing parameters.

    `discounts` is indexed by n-gram length and then by adjusted count. `total` is the sum over all
    unigrams, and `unknown` is the probability of an out-of-vocabulary word.
    """

    discounts: dict[int, np.ndarray]
    total: int
    unknown: float

    def discount(self, length: int, adjusted_counts: np.ndarray) -> np.ndarray:
        return self.discounts[length].take(adjusted_counts, mode="clip")

    def word_probability(self, adjusted_counts: np.ndarray) -> np.ndarray:
        return (adjusted_counts - self.discount(1, adjusted_counts)) / max(
            self.total, 1
        ) + self.unknown


class WordTotals(NamedTuple):
    """Per-word totals across all shards, indexed by small integer code.

    `following` and `discounted` are summed over the bigrams that start with the word.
    """

    weights: np.ndarray
    counts: np.ndarray
    evidence: np.ndarray
    following: np.ndarray
    discounted: np.ndarray


@dataclass(frozen=True)
class Weighting:
    """Global statistics that a shard needs to convert its counts into weights."""

    sharding: Sharding
    smoothing: Smoothing
    word_columns: Broadcast

    @property
    def words(self) -> WordTotals:
        return WordTotals(*self.word_columns.value)

    def entries(self, shard: pa.Table) -> Iterator[tuple[int, Entries]]:
        """Yield a shard's model entries as (entry type, entries), one sub-partition at a time.

        The weights of frequent words are not stored in any shard.
        """
        for part in self._parts(bundles.unpack(shard, PAIRS, 5), pivot=1):
            yield from enumerate(self._of_pairs(part))
        width = self.sharding.width
        for part in self._parts(
            bundles.unpack(shard, WINDOWS, width + 3), pivot=width - 2
        ):
            yield from enumerate(self._of_windows(part), 2)

    def _parts(self, records: np.ndarray, pivot: int) -> Iterator[np.ndarray]:
        for indices in self.sharding.parts(records[pivot - 1], records[pivot]):
            yield records.take(indices, axis=1)

    def _last_word_probability(self, records: np.ndarray) -> np.ndarray:
        adjusted_counts = self.sharding.look_up(
            self.words.evidence, records[-4], records[-1]
        )
        return self.smoothing.word_probability(adjusted_counts)

    def _of_pairs(self, records: np.ndarray) -> Iterator[Entries]:
        """Yield log-probability gains for rare words and bigrams starting with a frequent word."""
        bigrams = records[:2]
        counts = records[2]
        unigram_probs = self._last_word_probability(records)
        unigram_ids, indices = distinct(bigrams[1:])
        log_gains = np.log10(unigram_probs[indices] / self.smoothing.unknown)
        unigrams = Entries(
            slice(-2, -1),
            bigrams[1:, indices],
            log_gains,
            np.bincount(unigram_ids, counts),
        )
        yield unigrams.only(self.sharding.is_rare(unigrams.grams[0]))
        if self.sharding.order > 1:
            indices = np.flatnonzero(~self.sharding.is_rare(bigrams[0]))
            discounted_counts = records[3, indices] - self.smoothing.discount(
                2, records[3, indices]
            )
            log_gains = np.log10(
                1
                + discounted_counts
                / (self.words.discounted[bigrams[0, indices]] * unigram_probs[indices])
            )
            yield Entries(
                slice(-3, -1), bigrams[:, indices], log_gains, counts[indices]
            )

    def _of_windows(self, records: np.ndarray) -> Iterator[Entries]:
        """Yield the remaining n-grams' log-probability gains and context interpolation weights."""
        sharding, word_totals = self.sharding, self.words
        words = records[:-3]
        counts = records[-3]
        lower_order_probs = self._last_word_probability(records)
        for length in range(2, sharding.order + 1):
            ngram_ids, indices = distinct(words[-length:])
            ngrams = words[-length:, indices]
            adjusted_counts = records[-2, indices]
            if length > 2:
                adjusted_counts = sharding.evidence(words, counts, length, ngram_ids)
            context_ids, context_indices = distinct(ngrams[:-1])
            contexts = ngrams[:-1, context_indices]
            discount = self.smoothing.discount(length, adjusted_counts)
            context_totals = np.bincount(context_ids, adjusted_counts)
            discount_mass = np.bincount(context_ids, discount)
            if length == 2:
                context_totals = sharding.look_up(
                    word_totals.following, contexts[0], context_totals
                )
                discount_mass = sharding.look_up(
                    word_totals.discounted, contexts[0], discount_mass
                )
            discounted_counts = adjusted_counts - discount
            backoff_mass = discount_mass[context_ids] * lower_order_probs[indices]
            lower_order_probs = (
                (discounted_counts + backoff_mass) / context_totals[context_ids]
            )[ngram_ids]

            is_shard_local = sharding.is_rare(contexts[-1]) | (length > 2)
            log_gains = np.log10(1 + discounted_counts / backoff_mass)
            occurrences = np.bincount(ngram_ids, counts)
            yield Entries(slice(-length, None), ngrams, log_gains, occurrences).only(
                is_shard_local[context_ids]
            )
            yield Entries(
                slice(-length, -1),
                contexts,
                np.log10(discount_mass / context_totals),
                context_totals,
            ).only(is_shard_local)


class Shard:
    """In-memory lookup index over one shard's entries."""

    def __init__(self, weighting: Weighting, table: pa.Table):
        self._sharding = weighting.sharding
        self._words = weighting.words
        layouts = {}
        keys_by_type = defaultdict(list)
        weights_by_type = defaultdict(list)
        for entry_type, (window_slice, ngrams, weights, _) in weighting.entries(table):
            layouts[entry_type] = window_slice, len(ngrams)
            keys_by_type[entry_type].append(arrays.hash_tuples(ngrams))
            weights_by_type[entry_type].append(weights)
        self._entries = []
        for entry_type, layout in layouts.items():
            index = pd.Index(np.concatenate(keys_by_type.pop(entry_type)))
            self._entries.append(
                (
                    *layout,
                    index,
                    np.concatenate([*weights_by_type.pop(entry_type), [0.0]]),
                )
            )

    def weigh(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's weight and its number of highest-order n-gram matches."""
        sharding, pivots = self._sharding, windows[-2]
        weights = sharding.look_up(self._words.weights, pivots, 0)
        n_seen = np.zeros(len(pivots), np.int64)
        if sharding.order == 1:
            n_seen += sharding.look_up(self._words.counts, pivots, 0) > 0
        rare_indices = np.flatnonzero(sharding.is_rare(pivots))
        for window_slice, length, index, entry_weights in self._entries:
            # Entries that start at the pivot exist only for rare pivots.
            rows = rare_indices if window_slice.start == -2 else slice(None)
            match_indices = index.get_indexer(
                arrays.hash_tuples(windows[window_slice, rows])
            )
            weights[rows] += entry_weights[match_indices]
            if length == sharding.order:
                n_seen[rows] += match_indices >= 0
        return weights, n_seen


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize n-grams, returning an ID per row and a representative row index per ID."""
    ngram_ids, unique_hashes = pd.factorize(arrays.hash_tuples(ngrams))
    indices = np.empty(len(unique_hashes), np.int64)
    indices[ngram_ids] = np.arange(len(ngram_ids))
    return ngram_ids, indices


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Return the distinct n-grams with their total count appended as the last field."""
    ngram_ids, indices = distinct(ngrams)
    return np.vstack(
        [ngrams.take(indices, axis=1), np.bincount(ngram_ids, counts).astype(np.int64)]
    )
