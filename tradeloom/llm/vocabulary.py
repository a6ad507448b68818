"""A byte-level BPE vocabulary that encodes words by applying its merges exactly."""

import heapq
import json
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tradeloom.llm import arrays

# Words up to this many bytes use vectorized merging; longer ones are merged one by one with a heap.
_SHORT_WORD_LENGTH = 48


class Vocabulary:
    """Tokens and ranked merges loaded from a byte-level BPE file in the `tokenizers` format."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec, path)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        tokens = {token_id: content for content, token_id in self.specials.items()}
        for token, token_id in vocab.items():
            if token_id not in tokens:
                tokens[token_id] = token.translate(byte_decoder).encode("latin-1")
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        )

        raw_merges = spec["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        ]
        self._byte_ids = np.array([vocab[character] for character in alphabet])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to non-empty words, returning token ids and per-word offsets.

        Within a word, the lowest-ranked pair merges first, with ties going to the leftmost.
        """
        data, offsets = arrays.from_binary(words)
        lengths = np.diff(offsets)
        symbols = self._byte_ids[data]
        is_short = lengths <= _SHORT_WORD_LENGTH
        self._merge_short(symbols, offsets[:-1][is_short], lengths[is_short])
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_long(symbols[start:end].tolist())
        keep_mask = symbols >= 0
        return symbols[keep_mask].astype(np.int32), arrays.masked_offsets(
            keep_mask, offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = arrays.from_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        data, token_offsets = arrays.from_binary(
            self._tokens.take(ids[in_vocab].astype(np.int32))
        )
        spans = pairwise(token_offsets[arrays.masked_offsets(in_vocab, offsets)])
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in spans]
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one merge per word per iteration, in place. Removed symbols are set to -1."""
        no_merge = len(self._merged)
        active = arrays.concat_ranges(starts, lengths)
        while len(active):
            offsets = arrays.lengths_to_offsets(lengths)
            current = symbols[active]
            ranks = self._pairs.get_indexer(current << 32 | np.roll(current, -1))
            ranks[ranks < 0] = ranks[offsets[1:] - 1] = no_merge
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), offsets[:-1]
            )
            has_merge = best >> 32 < no_merge
            rank, pos = np.divmod(best[has_merge], 1 << 32)
            symbols[active[pos]], symbols[active[pos + 1]] = self._merged[rank], -1
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            lengths = lengths[has_merge] - 1

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single word in O(n log n) time. Removed symbols are set to -1."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end:
                return None
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        queue = [
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(queue)
        while queue:
            rank, pos = heapq.heappop(queue)
            if get_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(queue, (rank, changed_pos))
        return symbols


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        character if character.isprintable() and character != " " else next(substitutes)
        for character in map(chr, range(256))
    ]


def _check_supported(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
