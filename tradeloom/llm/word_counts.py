"""Count a corpus's tokens exactly, and use the counts to encode texts as symbols.

A text's tokens are its ASCII-lowercased words plus an end marker, each identified by a 64-bit
hash. Every frequent token has its own symbol. The last symbol is a placeholder for all rare
tokens, whose keys are packed alongside the symbols.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays
from tradeloom.llm.lookups import HotEntries
from tradeloom.llm.vector_table import KEY
from tradeloom.llm.words import Words, iter_blocks, count_items, map_blocks
from tradeloom.sources.scratch import materialize

SYMBOL_DTYPE = "<u2"
MAX_FREQUENT_TOKENS = 65_535
_END_SYMBOL = 2
# Tokens per block, and the per-row overhead measured in tokens.
_BLOCK_TOKENS, _ROW_TOKENS = 1 << 19, 16
# Bytes of text tokenized at once, sized so that the intermediate arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 17
# float32 represents integers of up to this many bits exactly.
_DIGIT_BITS = 24


@dataclass(frozen=True)
class TokenCounts:
    """The `count` per token `key`, the frequent tokens, and the total and distinct token counts."""

    table: DataFrame
    frequent: HotEntries
    total: int
    distinct: int

    @property
    def smoothed_total(self) -> int:
        """The total count with add-one smoothing, including one for the unknown token."""
        return self.total + self.distinct + 1

    @property
    def symbol_weights(self) -> np.ndarray:
        """The smoothed count of each frequent token, followed by that of the unknown token."""
        return np.append(self.frequent["count"], 0) + 1


def count_tokens(
    docs: DataFrame, max_frequent: int = MAX_FREQUENT_TOKENS
) -> TokenCounts:
    """Count all tokens in the corpus. Only the top `max_frequent` are collected to the driver."""
    if max_frequent > MAX_FREQUENT_TOKENS:
        raise ValueError(
            f"at most {MAX_FREQUENT_TOKENS} tokens can have a symbol of their own"
        )
    table = count_items(docs, lambda texts: pa.array(_tokens(texts)[0]), "long")
    total, distinct = table.agg(F.sum("count"), F.count("*")).first()
    return TokenCounts(table, HotEntries(table, max_frequent), total or 0, distinct)


def materialize_symbols(
    docs: DataFrame, counts: TokenCounts, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Materialize each text as `symbols`, with `passthrough_cols` in a struct named `carried`.

    `draw` is a hash of the text's tokens, and `block` identifies a size-bounded group of
    consecutive rows.
    """
    frequent, running_offset = counts.frequent, 0

    def encode(texts: pa.Array) -> pa.Array:
        nonlocal running_offset
        tokens, offsets = _tokens(texts)
        positions = running_offset + offsets + _ROW_TOKENS * np.arange(len(offsets))
        running_offset = positions[-1]
        symbols = frequent.find(tokens)
        is_rare = symbols < 0
        symbols[is_rare] = len(frequent)
        log_counts = np.log10(np.append(frequent["count"], 0) + 1)
        positional_hashes = arrays.chain_hash(
            arrays.concat_ranges(0, np.diff(offsets)), tokens
        )
        return arrays.as_struct(
            block=positions[:-1] // _BLOCK_TOKENS,
            draw=arrays.segment_sums(positional_hashes, offsets),
            symbols=arrays.as_binary(symbols.astype(SYMBOL_DTYPE), offsets),
            n_tokens=np.diff(offsets),
            n_rare=arrays.segment_counts(is_rare, offsets),
            frequent_log_counts=arrays.segment_sums(log_counts[symbols], offsets),
            keys=arrays.as_binary(
                tokens[is_rare].astype(KEY), arrays.masked_offsets(is_rare, offsets)
            ),
        )

    stats_fields = "n_tokens long, n_rare long, frequent_log_counts double"
    schema = f"block long, draw long, symbols binary, {stats_fields}, keys binary"
    encoded = map_blocks("text", encode, schema).alias("rewritten")
    encoded_df = docs.select(F.struct(*passthrough_cols).alias("carried"), encoded)
    block = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")
    return materialize(
        encoded_df.select("carried", "rewritten.*").withColumn("block", block)
    )


def split_counts_into_digits(counts: TokenCounts) -> DataFrame:
    """Split each `key`'s count into two digits that stay exact as float32 vector components."""
    high = F.shiftright("count", _DIGIT_BITS)
    low = F.col("count") % (1 << _DIGIT_BITS)
    return counts.table.select("key", high.alias("high"), low.alias("low"))


def rare_token_totals(
    digits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sum of log10(count + 1) and its number of nonzero counts.

    `digits` holds the counts as encoded by `split_counts_into_digits`.
    """
    counts = digits.astype(np.float64) @ [1 << _DIGIT_BITS, 1]
    return arrays.segment_sums(np.log10(counts + 1), offsets), arrays.segment_counts(
        counts > 0, offsets
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    chunks = list(iter_blocks(texts, _CHUNK_BYTES)) or [texts]
    tokens, offsets = zip(
        *(Words(chunk, lower=True).framed([], [_END_SYMBOL]) for chunk in chunks)
    )
    return np.concatenate(tokens), arrays.lengths_to_offsets(
        np.concatenate([*map(np.diff, offsets)])
    )
