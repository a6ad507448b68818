"""A lexicon mapping words to id lists, stored as a minimal acyclic finite-state transducer (FST).

Each id is emitted on the first arc where it is common to all words passing through. Words with the
same suffix and the same remaining ids then share states, as words with the same prefix do in a trie.

The FST is one flat file of 32-bit integers: the arc count and the root state; each arc's key (state
and label, sorted), target state and offset into the ids; and the ids.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from tradeloom.llm import arrays

# Label of the end-of-word arc. It follows the 256 byte values.
_END_LABEL = 256
_LABEL_COUNT = 257
_CELL_DTYPE = "<u4"


def compile_lexicon(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a transducer that maps exactly these words to their ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        def get_next_label(entry: tuple[bytes, tuple]) -> int:
            return entry[0][depth] if depth < len(entry[0]) else _END_LABEL

        arcs = []
        for label, group in groupby(entries, get_next_label):
            child_entries = list(group)
            id_prefix = commonprefix([ids for _, ids in child_entries])
            target = (
                0
                if label == _END_LABEL
                else build_state(child_entries, depth + 1, len(id_prefix))
            )
            arcs.append((label, target, id_prefix[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(
        sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    keys, targets, id_offsets, ids = [], [], [0], []
    for arcs, state in states.items():
        for label, target, output in arcs:
            keys.append(state * _LABEL_COUNT + label)
            targets.append(target)
            ids.extend(output)
            id_offsets.append(len(ids))
    return np.array(
        [len(keys), root, *keys, *targets, *id_offsets, *ids], _CELL_DTYPE
    ).tobytes()


class Transducer:
    """A compiled lexicon, memory-mapped so that workers on the same machine share one copy."""

    def __init__(self, path: str):
        cells = np.asarray(np.memmap(path, _CELL_DTYPE, mode="r"))
        self.arc_count = int(cells[0])
        self._root = cells[1]
        sections = np.split(
            cells[2:], [self.arc_count, 2 * self.arc_count, 3 * self.arc_count + 1]
        )
        self._keys, self._targets, self._id_offsets, self._ids = sections

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and per-word offsets for a batch of words. Unknown words get no ids.

        The traversal is vectorized: all words advance through the automaton one byte per step.
        """
        lengths = np.diff(offsets)
        accepted = np.zeros(len(lengths), bool)
        active = np.arange(len(lengths) if self.arc_count else 0)
        states = np.full(len(active), self._root)
        emitting_words = [active[:0]]
        emitting_arcs = [active[:0]]
        depth = 0
        while len(active):
            in_word = depth < lengths[active]
            labels = np.full(len(active), _END_LABEL, _CELL_DTYPE)
            labels[in_word] = data[offsets[active[in_word]] + depth]
            keys = states * _LABEL_COUNT + labels
            arcs = np.minimum(np.searchsorted(self._keys, keys), self.arc_count - 1)
            has_arc = self._keys[arcs] == keys
            has_output = has_arc & (self._id_offsets[arcs + 1] > self._id_offsets[arcs])
            emitting_words.append(active[has_output])
            emitting_arcs.append(arcs[has_output])
            accepted[active[has_arc & ~in_word]] = True
            active = active[has_arc & in_word]
            states = self._targets[arcs[has_arc & in_word]]
            depth += 1

        words = np.concatenate(emitting_words)
        arcs = np.concatenate(emitting_arcs)
        order = np.argsort(words, kind="stable")
        order = order[accepted[words[order]]]
        words, arcs = words[order], arcs[order]
        starts = self._id_offsets[arcs].astype(np.int64)
        counts = self._id_offsets[arcs + 1] - starts
        word_offsets = arrays.lengths_to_offsets(counts)[
            np.searchsorted(words, np.arange(len(offsets)))
        ]
        return (
            self._ids[arrays.concat_ranges(starts, counts)].astype(np.int32),
            word_offsets,
        )
