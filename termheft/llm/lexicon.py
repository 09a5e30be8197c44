"""A memory-mapped, minimal acyclic finite-state transducer (FST) from words to id sequences.

Ids are emitted on the earliest arc that determines them, and states with identical arcs are merged
(Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2000). Words
therefore share suffixes as well as prefixes.

The file holds little-endian 32-bit integers: the start state and the number of arcs, then the arcs'
sorted keys `state * 257 + label`, their target states, the offsets of their outputs, and the
outputs. Label 256 marks the end of a word.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from termheft.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

END = 256
N_LABELS = END + 1
MAX_WORD_BYTES = 64
CELL_DTYPE = np.dtype("<u4")


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the FST that maps words of at most `MAX_WORD_BYTES` bytes to their ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(
            words, lambda x: x[0][depth] if depth < len(x[0]) else END
        ):
            group = list(group)
            common_prefix = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            target = (
                0 if label == END else build_state(group, depth + 1, len(common_prefix))
            )
            arcs.append((label, target, common_prefix[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    arcs = list(chain.from_iterable(states))
    sections = (
        [start, len(arcs)],
        (
            state * N_LABELS + label
            for state_arcs, state in states.items()
            for label, _, _ in state_arcs
        ),
        (target for _, target, _ in arcs),
        lengths_to_offsets([len(output) for _, _, output in arcs]).tolist(),
        chain.from_iterable(output for _, _, output in arcs),
    )
    return np.fromiter(chain(*sections), CELL_DTYPE).tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped so that all tasks on a machine share its pages."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, CELL_DTYPE, mode="r"))
        self.start, n_arcs = map(int, data[:2])
        sections = np.split(data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self.keys, self.targets, self.output_offsets, self.outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and the ids of each word (empty if it is unknown).

        The traversal is vectorized across words and consumes one byte per step.
        """
        content, offsets = flatten_bytes(words)
        labels = np.insert(content.astype(CELL_DTYPE), offsets[1:], END)
        is_known = np.zeros(len(words), bool)
        active_rows = np.arange(len(words) if len(self.keys) else 0)
        positions = offsets[active_rows] + active_rows
        states = np.full(len(active_rows), self.start, CELL_DTYPE)
        emission_chunks = [np.empty((2, 0), np.int64)]
        while len(active_rows):
            label = labels[positions]
            keys = states * N_LABELS + label
            arcs = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            has_arc = self.keys[arcs] == keys
            has_output = has_arc & (
                self.output_offsets[arcs + 1] > self.output_offsets[arcs]
            )
            emission_chunks.append(
                np.stack([active_rows[has_output], arcs[has_output]])
            )
            is_known[active_rows[has_arc & (label == END)]] = True
            has_next = has_arc & (label != END)
            active_rows = active_rows[has_next]
            positions = positions[has_next] + 1
            states = self.targets[arcs[has_next]]

        emissions = np.concatenate(emission_chunks, axis=1)
        emissions = emissions[:, is_known[emissions[0]]]
        row_ids, arcs = emissions[:, np.argsort(emissions[0], kind="stable")]
        starts = self.output_offsets[arcs].astype(np.int64)
        lengths = self.output_offsets[arcs + 1] - starts
        ids = self.outputs[concat_ranges(starts, lengths)].astype(np.int32)
        n_ids = np.bincount(np.repeat(row_ids, lengths), minlength=len(words))
        return is_known, to_list_array(ids, lengths_to_offsets(n_ids))
