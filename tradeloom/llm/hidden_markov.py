"""A hidden Markov model over sequences of symbols: Baum-Welch training and exact likelihoods.

The forward and backward passes are vectorized over a batch of sequences, sorted longest first, and
rescale just often enough to prevent underflow at any sequence length.

Every token has its own emission probability in each state. Emissions for frequent tokens are
broadcast. Those for rare tokens are derived from expected counts, which are stored in a table and
joined to the input rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays
from tradeloom.llm.vector_table import (
    COMPONENT,
    KEY,
    PACKED_VECTORS_SCHEMA,
    VectorTable,
    pack,
    sum_by_key,
    sum_packed_vectors,
    unpack_vectors,
)
from tradeloom.llm.word_counts import SYMBOL_DTYPE, TokenCounts

# Number of state probabilities a task buffers between the forward and backward passes.
_MAX_BUFFERED_PROBABILITIES = 1 << 22
# Orders of magnitude that probabilities may shrink by before rescaling. A double allows 307.
_HEADROOM = 200
# Weight of the corpus-wide distribution in each state's emissions, to avoid zero probabilities.
_SMOOTHING = 0.1
# Initial weights of a state's seed sequence and of its self-transition.
_SEED_SHARE, _STICKINESS = 0.3, 0.95
# Number of expected-count matrix rows aggregated per shuffle address.
_ROWS_PER_ADDRESS = 256


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM with a `transitions` row per state plus a start row, and an `emissions` row per symbol.

    The last symbol represents the unknown token. A rare token's emissions are those of the unknown
    token plus its expected counts multiplied by `slopes`.
    """

    transitions: np.ndarray
    emissions: np.ndarray
    slopes: np.ndarray | None = None

    def unfolded(
        self, symbols: np.ndarray, vectors: pa.Array
    ) -> tuple[HiddenMarkovModel, np.ndarray]:
        """Expand the model and symbols with one symbol per rare token, using counts in `vectors`."""
        num_symbols, num_states = self.emissions.shape
        counts = arrays.from_binary(vectors, COMPONENT)[0].reshape(-1, num_states)
        remapped_symbols = symbols.astype(np.int32)
        remapped_symbols[symbols == num_symbols - 1] = num_symbols + np.arange(
            len(counts)
        )
        emissions = np.empty((num_symbols + len(counts), num_states))
        emissions[:num_symbols] = self.emissions
        np.matmul(counts, self.slopes, out=emissions[num_symbols:])
        emissions[num_symbols:] += self.emissions[-1]
        return HiddenMarkovModel(self.transitions, emissions), remapped_symbols

    def log10_likelihood(self, sequences: Column | str) -> Column:
        """Return the exact log10 probability of each full sequence, summed over all state paths."""

        @F.arrow_udf("double")
        def likelihood(packed: pa.Array) -> pa.Array:
            return self.score(packed)

        return likelihood(sequences)

    def score(self, sequences: pa.Array, vectors: pa.Array | None = None) -> pa.Array:
        """Compute `log10_likelihood` within a task, given the count `vectors` of any rare tokens."""
        model, (symbols, offsets) = self, arrays.from_binary(sequences, SYMBOL_DTYPE)
        if vectors is not None:
            model, symbols = self.unfolded(symbols, vectors)
        order = np.argsort(-np.diff(offsets))
        log_probs = np.zeros(len(order))
        for observed, _, scales in model._forward(
            symbols, offsets[order], np.diff(offsets)[order]
        ):
            if scales is not None:
                log_probs[len(observed) - len(scales) : len(observed)] += np.log10(
                    scales
                )
        return pa.array(log_probs[np.argsort(order)])

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return expected transition counts stacked above expected emission counts (the E-step)."""
        order = np.argsort(-lengths)
        steps = list(self._forward(symbols, starts[order], lengths[order]))
        transitions = self.transitions[:-1]
        num_states = self.emissions.shape[1]
        counts = np.zeros((num_states + 1 + len(self.emissions), num_states))
        transition_counts = counts[:num_states]
        emission_counts = counts[num_states + 1 :].ravel()
        transitions_t = transitions.T.copy()
        state_ids = np.arange(num_states)[:, None]
        state_probs = weighted_beta = np.empty((0, num_states))
        while steps:
            observed, state_probs, scales = steps.pop()
            continuing_probs = state_probs[: len(weighted_beta)]
            beta = weighted_beta.dot(transitions_t)
            transition_counts += continuing_probs.T.dot(weighted_beta)
            continuing_probs *= beta
            np.add.at(
                emission_counts,
                (observed.astype(np.intp) * num_states + state_ids).ravel(),
                state_probs.T.ravel(),
            )
            weighted_beta = self.emissions.take(observed, axis=0)
            if scales is not None:
                weighted_beta[-len(scales) :] /= scales[:, None]
            weighted_beta[: len(beta)] *= beta
        transition_counts *= transitions
        counts[num_states] = state_probs.sum(axis=0)
        return counts

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """Yield the active sequences' symbols, forward probabilities and any scale factors per step.

        The probabilities of the last `len(scales)` sequences are normalized to sum to one. This
        covers all sequences periodically, and otherwise only those that end at the current step.
        """
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0) + 1)
        )
        transitions = self.transitions[:-1]
        predicted = self.transitions[-1:]
        ones = np.ones(len(transitions))
        rescale_interval = self._safe_steps()
        for step, (num_active, num_continuing) in enumerate(
            pairwise(active_counts.tolist())
        ):
            observed = symbols[step:].take(starts[:num_active])
            alpha = self.emissions.take(observed, axis=0)
            scales = None
            alpha *= predicted[:num_active]
            num_unscaled = num_continuing if step % rescale_interval else 0
            if num_unscaled < num_active:
                scales = alpha[num_unscaled:].dot(ones)
                alpha[num_unscaled:] /= scales[:, None]
            predicted = alpha.dot(transitions)
            yield observed, alpha, scales

    def _safe_steps(self) -> int:
        """Return a rescaling interval that is safe even if every emission is the least likely."""
        min_emission = np.clip(self.emissions.min(), 10.0**-_HEADROOM, 0.1)
        return max(int(_HEADROOM / -np.log10(min_emission)), 1)


def baum_welch(
    df: DataFrame,
    counts: TokenCounts,
    rare_table: VectorTable | None,
    num_states: int,
    num_iterations: int,
    segment_length: int,
) -> HiddenMarkovModel:
    """Train an HMM on the `symbols` of all rows, aggregating expected counts across partitions.

    `counts` holds the token counts of `df`. Expected counts for any rare tokens are stored in
    `rare_table`. To bound task memory, sequences are split into segments of `segment_length`, all
    of which are used for training.
    """
    if num_iterations < 1:
        raise ValueError("training needs at least one pass")
    model = _initialize_model(df, counts, rare_table, num_states, segment_length)
    for _ in range(num_iterations):
        expected = aggregate_expected_counts(df, model, segment_length, rare_table)
        transition_counts = expected[: num_states + 1] + 1
        emission_counts = expected[num_states + 1 :]
        model = HiddenMarkovModel(
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
            *_smooth_emissions(emission_counts, counts),
        )
    return model


def aggregate_expected_counts(
    df: DataFrame,
    model: HiddenMarkovModel,
    segment_length: int,
    rare_table: VectorTable | None = None,
) -> np.ndarray:
    """Sum the model's `expected_counts` over all rows, with one partial aggregate per task.

    The last row is the total for rare tokens. Their per-token counts overwrite those read from
    `rare_table`.
    """
    num_states = model.emissions.shape[1]
    num_rows = num_states + 1 + len(model.emissions)
    num_shards = rare_table.shards if rare_table else 0
    broadcast_model = df.sparkSession.sparkContext.broadcast(astuple(model))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_rows, num_states))
        capacity = _MAX_BUFFERED_PROBABILITIES // num_states
        for batch in _rebatch(batches, capacity):
            batch_model = HiddenMarkovModel(*broadcast_model.value)
            symbols, offsets = arrays.from_binary(batch["symbols"], SYMBOL_DTYPE)
            if num_shards:
                batch_model, symbols = batch_model.unfolded(symbols, batch["vectors"])
            starts, lengths = _split_segments(offsets, segment_length)
            first_chunk, *other_chunks = [*arrays.batch_slices(lengths, capacity)] or [
                slice(0)
            ]
            expected = batch_model.expected_counts(
                symbols, starts[first_chunk], lengths[first_chunk]
            )
            for chunk in other_chunks:
                expected += batch_model.expected_counts(
                    symbols, starts[chunk], lengths[chunk]
                )
            totals += expected[:num_rows]
            if num_shards:
                rare_keys, _ = arrays.from_binary(batch["keys"], KEY)
                keys, sums = sum_by_key(rare_keys, expected[num_rows:])
                totals[-1] += sums.sum(axis=0)
                yield pack(keys % num_shards, keys, sums)
        # Negative addresses keep the model's count rows separate from the rare-token shards.
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pack(
            -1 - nonzero_rows // _ROWS_PER_ADDRESS, nonzero_rows, totals[nonzero_rows]
        )

    def count_block(block: pa.RecordBatch) -> pa.Table:
        return pa.Table.from_batches(count_partition(iter([block])))

    if rare_table:
        summed_df = rare_table.update(
            df.select("block", "symbols", "keys"), count_block
        )
        packed_df = summed_df.where(F.col("address") < 0)
    else:
        packed_df = sum_packed_vectors(
            df.select("symbols").mapInArrow(count_partition, PACKED_VECTORS_SCHEMA),
            num_states,
        )
    row_indices, sums = unpack_vectors(packed_df.toArrow(), num_states)
    broadcast_model.unpersist()
    counts = np.zeros((num_rows, num_states))
    counts[row_indices] = sums
    return counts


def _rebatch(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of roughly `capacity` symbols without splitting rows."""
    for batch in batches:
        _, offsets = arrays.from_binary(batch["symbols"], SYMBOL_DTYPE)
        yield from (
            batch[chunk] for chunk in arrays.batch_slices(np.diff(offsets), capacity)
        )


def _split_segments(
    offsets: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into segments and return their starts and lengths, longest first."""
    num_segments = -(-np.diff(offsets) // max_length)
    starts = np.repeat(offsets[:-1], num_segments) + max_length * arrays.concat_ranges(
        0, num_segments
    )
    lengths = np.minimum(np.repeat(offsets[1:], num_segments) - starts, max_length)
    order = np.argsort(-lengths)
    return starts[order], lengths[order]


def _smooth_emissions(
    emission_counts: np.ndarray, counts: TokenCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return smoothed emissions and slopes, splitting the add-one pseudocount across states."""
    occupancy = emission_counts.sum(axis=0)
    pseudocounts = (occupancy + 1) / (occupancy + 1).sum()
    state_weights = (1 - _SMOOTHING) / (
        occupancy + (counts.distinct + 1) * pseudocounts
    )
    corpus_weight = _SMOOTHING / counts.smoothed_total
    unknown = pseudocounts * state_weights + corpus_weight
    slopes = np.diag(state_weights) + corpus_weight
    return np.vstack([unknown + emission_counts[:-1] @ slopes, unknown]), slopes


def _initialize_model(
    df: DataFrame,
    counts: TokenCounts,
    rare_table: VectorTable | None,
    num_states: int,
    segment_length: int,
) -> HiddenMarkovModel:
    """Initialize the model, biasing each state towards a hash-sampled segment to break symmetry."""
    segment = F.substring(
        "symbols", 1, segment_length * np.dtype(SYMBOL_DTYPE).itemsize
    )
    rare_keys = F.substring("keys", 1, segment_length * np.dtype(KEY).itemsize)
    draws = [
        row.draw
        for row in df.select("draw").distinct().orderBy("draw").take(num_states)
    ]
    seeds_df = (
        df.where(F.col("draw").isin(draws))
        .select("draw", segment, rare_keys)
        .distinct()
    )
    unigram_probs = counts.symbol_weights / counts.smoothed_total
    emissions = np.tile(unigram_probs[:, None], num_states)
    perturbations = defaultdict(lambda: np.zeros(num_states))
    for state, (_, seed, keys) in enumerate(sorted(seeds_df.collect())[:num_states]):
        seed_counts = np.bincount(
            np.frombuffer(seed, SYMBOL_DTYPE), minlength=len(unigram_probs)
        )
        increment = _SEED_SHARE / seed_counts.sum()
        emissions[:, state] += (
            increment * np.append(seed_counts[:-1], 0) - _SEED_SHARE * unigram_probs
        )
        for key in np.frombuffer(keys, KEY)[: seed_counts[-1]].tolist():
            perturbations[key][state] += increment
    if rare_table:
        _store_seed_perturbations(perturbations, counts, rare_table)
    state_transitions = (
        _STICKINESS * np.eye(num_states) + (1 - _STICKINESS) / num_states
    )
    transitions = np.vstack([state_transitions, np.full(num_states, 1 / num_states)])
    return HiddenMarkovModel(transitions, emissions, np.eye(num_states))


def _store_seed_perturbations(
    perturbations: dict[int, np.ndarray], counts: TokenCounts, rare_table: VectorTable
) -> None:
    """Store the seed perturbations of rare tokens, divided by each token's smoothed count.

    A factor common to all states does not affect expected counts. After this normalization, rare
    tokens outside the seeds have the unknown token's emissions and need no entry in the first
    iteration.
    """
    matched = counts.table.where(F.col("key").isin(list(perturbations))).toArrow()
    keys = matched["key"].to_numpy()
    weights = matched["count"].to_numpy() + 1
    vectors = (
        np.reshape([perturbations[key] for key in keys], (-1, rare_table.width))
        / weights[:, None]
    )
    packed_rows = pack(keys % rare_table.shards, keys, vectors).to_pylist()
    rare_table.store(
        counts.table.sparkSession.createDataFrame(packed_rows, PACKED_VECTORS_SCHEMA)
    )
