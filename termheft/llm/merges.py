"""The vocabulary of a byte-level BPE tokenizer and an exact implementation of its merge rules.

A word starts as one id per byte. The adjacent pair with the lowest rank is merged repeatedly,
leftmost first on ties, until no merge rule applies.
"""

import heapq
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from termheft.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

MAX_MATRIX_WIDTH = 48


class ByteBpe:
    """A BPE model loaded from a `tokenizers` JSON file. Unsupported options raise `ValueError`."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        alphabet = byte_alphabet()
        self.byte_ids = np.array([vocab[character] for character in alphabet], np.int64)
        self.specials = {x["content"].encode(): x["id"] for x in config["added_tokens"]}

        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_token = {id_: token for token, id_ in self.specials.items()}
        for token, id_ in vocab.items():
            if id_ not in id_to_token:
                id_to_token[id_] = token.translate(char_to_byte).encode("latin-1")
        self.tokens = pa.array(
            [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 2)]
        )

        pairs = [
            x.split(" ") if isinstance(x, str) else x for x in config["model"]["merges"]
        ]
        self.pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self.merged = np.array([vocab[left + right] for left, right in pairs], np.int64)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply the merge rules and return the token ids of each word.

        Words of equal length are processed as one matrix, longest first. Each step merges one pair
        per row, which shrinks the matrix by a column, and then appends the words of the new width.
        """
        content, offsets = flatten_bytes(words)
        ids = self.byte_ids[content]
        lengths = np.diff(offsets)
        n_ids = np.minimum(lengths, 1)
        max_width = int(lengths[lengths <= MAX_MATRIX_WIDTH].max(initial=1))
        rows = np.empty(0, np.int64)
        matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            new_rows = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            rows = np.append(rows, new_rows)
            matrix = np.vstack([matrix, ids[offsets[new_rows, None] + columns]])
            ranks = self.pairs.get_indexer(
                (matrix[:, :-1] << 32 | matrix[:, 1:]).ravel()
            )
            ranks = ranks.reshape(-1, width - 1)
            # Compare as unsigned so that pairs with no merge rule (rank -1) sort last.
            pos = ranks.view(np.uint64).argmin(axis=1)
            rank = ranks[np.arange(len(rows)), pos]
            done = rank < 0
            ids[offsets[rows[done], None] + columns], n_ids[rows[done]] = (
                matrix[done],
                width,
            )
            rows = rows[~done]
            matrix = matrix[~done]
            pos = pos[~done]
            matrix[np.arange(len(rows)), pos] = self.merged[rank[~done]]
            matrix = np.where(
                columns[:-1] <= pos[:, None], matrix[:, :-1], matrix[:, 1:]
            )
        ids[offsets[rows]] = matrix[:, 0]
        for row in np.flatnonzero(lengths > MAX_MATRIX_WIDTH):
            merged = self._merge_long(ids[offsets[row] : offsets[row + 1]].tolist())
            ids[offsets[row] : offsets[row] + len(merged)], n_ids[row] = merged, len(
                merged
            )
        return to_list_array(
            ids[concat_ranges(offsets[:-1], n_ids)].astype(np.int32),
            lengths_to_offsets(n_ids),
        )

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge a single word of n bytes in O(n log n), using a heap over a doubly linked list."""
        tombstone = -1
        ids.append(tombstone)
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_rank(pos: int) -> int | None:
            is_pair = tombstone not in (ids[pos], ids[next_pos[pos] % len(ids)])
            return (
                self._ranks.get(ids[pos] << 32 | ids[next_pos[pos]])
                if is_pair
                else None
            )

        def push_pair(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, rank << 32 | pos)

        heap: list[int] = []
        for pos in range(len(ids) - 1):
            push_pair(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self.merged[rank]), tombstone
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [id_ for id_ in ids if id_ != tombstone]

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte.

    Visible Latin-1 characters map to themselves. Other bytes get consecutive code points from U+0100.
    """
    substitutes = map(chr, range(256, 512))
    return [
        x if x.isprintable() and x != " " else next(substitutes)
        for x in map(chr, range(256))
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    violations = [
        model["type"] != "BPE" or any(map(model.get, unsupported_options)),
        config["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        any(
            x["single_word"] or x["lstrip"] or x["rstrip"]
            for x in config["added_tokens"]
        ),
    ]
    if any(violations):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )
