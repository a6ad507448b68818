r"""Pre-tokenize texts into the words within which byte-level BPE merges are applied.

The splits match the following regex, but are vectorized over a whole block using the classes of
adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Collection
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tradeloom.llm import arrays
from tradeloom.llm.words import iter_blocks, is_continuation

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes of text processed at once. Each character needs tens of bytes of working memory.
_CHUNK_BYTES = 1 << 18


class Pretokenizer:
    """Splits texts into words, treating each occurrence of a special token as a separate word."""

    def __init__(self, special_tokens: Collection[bytes] = ()):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, returning a flat binary array and the per-text offsets."""
        chunk_results = [
            self._cut(chunk)
            for chunk in list(iter_blocks(texts, _CHUNK_BYTES)) or [texts]
        ]
        word_counts = np.concatenate([np.diff(offsets) for _, offsets in chunk_results])
        return pa.concat_arrays(
            [words for words, _ in chunk_results]
        ), arrays.lengths_to_offsets(word_counts)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = arrays.from_binary(texts)
        content = data.tobytes()
        code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(np.append(~is_continuation(data), True))

        special_spans = np.searchsorted(
            byte_offsets, self._find_specials(content, text_offsets)
        )
        is_boundary = np.zeros(len(byte_offsets), bool)
        is_boundary[np.searchsorted(byte_offsets, text_offsets)] = is_boundary[
            special_spans
        ] = True
        is_word_start = _word_start_mask(
            code_points, self._classify(code_points), is_boundary
        )
        is_word_start[
            arrays.concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False

        word_offsets = byte_offsets[is_word_start]
        return arrays.as_binary(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _find_specials(self, content: bytes, text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._specials and self._specials.search(content):
            for start, end in pairwise(text_offsets):
                spans += [
                    match.span()
                    for match in self._specials.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    @cached_property
    def _known_classes(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._known_classes[code_points]
        is_uncached = classes == _UNKNOWN
        for code_point in np.unique(code_points[is_uncached]):
            self._known_classes[code_point] = _classify_character(chr(code_point))
        classes[is_uncached] = self._known_classes[code_points[is_uncached]]
        return classes


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version can differ from Python's."""
    byte_level = ByteLevel(add_prefix_space=False)
    for char_class, sample_char in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(byte_level.pre_tokenize_str(sample_char + character)) == 1:
            return char_class
    return _SPACE


def _word_start_mask(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, including the end position. Words never cross a boundary."""
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + shift]]
            matches = matches[code_points[matches + shift] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start
