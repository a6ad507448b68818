"""Score documents with a hidden Markov language model trained on the same corpus.

Each hidden state learns an emission probability for every token in the corpus, however rare, and
reserves probability mass for the unknown token. Counts use add-one smoothing, so the model assigns
a probability to every text and is comparable with a unigram model built from the same counts.
"""

from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays, word_counts
from tradeloom.llm.hidden_markov import HiddenMarkovModel, baum_welch
from tradeloom.llm.vector_table import COMPONENT, VectorTable
from tradeloom.llm.word_counts import split_counts_into_digits, rare_token_totals
from tradeloom.operators.frames import union_all
from tradeloom.sources.scratch import materialize


def score_likelihood(
    docs: DataFrame,
    held_out: Column | None = None,
    n_states: int = 8,
    passes: int = 4,
    max_frequent_tokens: int = word_counts.MAX_FREQUENT_TOKENS,
    segment_length: int = 1024,
) -> DataFrame:
    """Train for `passes` iterations on the rows that are not `held_out`, then score every row.

    The result has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, and two log10 probabilities of the text: `base_score` under the add-one unigram
    model and `score` under the hidden Markov model. Emissions for up to `max_frequent_tokens` tokens
    are broadcast and the rest are joined; this setting does not affect the result.

    A null or empty text is a single end token. A null `held_out` is treated as false. Duplicate
    rows are each counted and scored. If there is no training data, both scores are 0.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    counts = word_counts.count_tokens(docs.where(~held_out), max_frequent_tokens)
    encoded_docs = word_counts.materialize_symbols(
        docs, counts, ["doc_id", held_out.alias("held_out")]
    )
    train_docs = encoded_docs.where(~F.col("carried.held_out"))
    table = None
    if counts.distinct > len(counts.frequent):
        table = VectorTable(n_states, encoded_docs)
    model = baum_welch(train_docs, counts, table, n_states, passes, segment_length)

    if table:
        table.widen(split_counts_into_digits(counts))
        scored = _score_in_waves(encoded_docs, model, table)
    else:
        scored = encoded_docs.withColumns(
            {**_empty_totals(), "score": model.log10_likelihood("symbols")}
        )
    n_tokens = F.col("n_tokens")
    n_rare = F.col("n_rare")
    log_counts = F.col("frequent_log_counts") + F.col("rare_log_counts")
    return scored.select(
        "carried.*",
        n_tokens,
        (n_tokens - n_rare + F.col("n_rare_known")).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log10(counts.smoothed_total)).alias("base_score"),
        "score",
    )


def _empty_totals() -> dict[str, Column]:
    """Return zero totals for a text whose rare tokens were all unseen in training."""
    return {"rare_log_counts": F.lit(0.0), "n_rare_known": F.lit(0).cast("long")}


def _score_in_waves(
    encoded_docs: DataFrame, model: HiddenMarkovModel, table: VectorTable
) -> DataFrame:
    """Score documents under both models with a single vector lookup.

    Each vector holds a token's expected count per state, followed by the digits of its raw count.
    """
    n_states = model.emissions.shape[1]
    width = table.width
    packed_cols = ["symbols", "keys"]
    schema = (
        encoded_docs.drop(*packed_cols)
        .withColumns({**_empty_totals(), "score": F.lit(0.0)})
        .schema
    )
    names = schema.fieldNames()

    def score_block(block: pa.RecordBatch) -> pa.Table:
        components, offsets = arrays.from_binary(block["vectors"], COMPONENT)
        vectors = components.reshape(-1, width)
        offsets = offsets // width
        expected_counts = arrays.as_binary(
            vectors[:, :n_states].ravel(), offsets * n_states
        )
        totals = rare_token_totals(vectors[:, n_states:], offsets)
        passthrough = block.drop_columns([*packed_cols, "vectors"]).columns
        return pa.table(
            [*passthrough, *totals, model.score(block["symbols"], expected_counts)],
            names,
        )

    return union_all(
        map(materialize, table.map_waves(encoded_docs, score_block, schema))
    )
