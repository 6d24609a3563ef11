"""Byte-level BPE by dynamic programming (DP) over prefixes.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. Among the tokens that are suffixes of a prefix, exactly one is therefore compatible with the
last token of the preceding prefix. The DP table stores that last token for every prefix, so any
prefix's encoding can be recovered by backtracking.

An entry never depends on later bytes. Appending text therefore extends the table, an edit
invalidates only the rest of its pre-tokenized piece, and pieces with a common prefix share entries.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterable, Sequence
from functools import cache, cached_property, lru_cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from starmill.llm.arrays import (
    lengths_to_offsets,
    gather_and_concat_lists,
    from_utf8_buffer,
    to_utf8_buffer,
)
from starmill.llm.frames import to_valid_text, with_computed_columns
from starmill.llm.vocabularies import SPLIT_PATTERN, recent_characters

_PAIR_CACHE_SIZE = 1 << 17


class BpeVocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. Token ids are merge ranks.

    Pre-tokenization treats characters matching ``unassigned`` as neither letters nor digits.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        unassigned: re.Pattern | None = None,
    ):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.unassigned = unassigned

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BpeVocabulary:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        return cls(ranks, pattern, recent_characters())

    def split(self, text: str) -> list[str]:
        """Pre-tokenize a text into pieces that are encoded independently."""
        if self.unassigned and not text.isascii() and self.unassigned.search(text):
            masked = self.unassigned.sub("\N{REPLACEMENT CHARACTER}", text)
            return [
                text[slice(*piece.span())] for piece in self.pattern.finditer(masked)
            ]
        return self.pattern.findall(text, concurrent=False)

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend the DP table in place with the last token of each remaining prefix of ``piece``."""
        get_rank = self.ranks.get
        is_valid_pair = self._follows
        for end in range(len(table) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = get_rank(piece[start:end])
                # If no shorter token is compatible, the whole prefix is a single token.
                if token is not None and (
                    not start or is_valid_pair(table[start - 1], token)
                ):
                    table.append(token)
                    break
        return table

    def read_back(self, table: Sequence[int], piece: bytes) -> list[int]:
        """Backtrack through the DP table to get a piece's token ids.

        A piece that is itself a token is not split, even if no merge sequence produces it.
        """
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, end, tokens = [], len(piece), self.tokens
        while end:
            ids.append(last_token := table[end - 1])
            end -= len(tokens[last_token])
        return ids[::-1]

    @cached_property
    def _follows(self) -> Callable[[int, int], bool]:
        history = cache(partial(_merge_history, self.ranks, self.tokens))
        return lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, self.ranks, history)
        )

    def __reduce__(self):
        return type(self), (self.ranks, self.pattern.pattern, self.unassigned)


def encode(
    docs: DataFrame, vocabulary: BpeVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add each full text's token ``ids``, without special tokens and without a shuffle.

    Returns one row per input row, including duplicates. Null or empty text yields an empty array.
    Runtime is linear in text length. Other columns are preserved; an existing ``ids`` is replaced.
    """
    return with_computed_columns(
        docs, partial(_encode, vocabulary), "ids array<int>", to_valid_text(text_col)
    )


def decode(df: DataFrame, vocabulary: BpeVocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode each list of token ids to bytes in a new ``decoded`` column.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    vocabulary_ids = pa.array(vocabulary.tokens.keys(), pa.int32())
    tokens = pa.array(vocabulary.tokens.values(), pa.binary())

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        token_bytes = tokens.take(pc.index_in(id_lists.flatten(), vocabulary_ids))
        row_offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        data, byte_offsets = to_utf8_buffer(token_bytes.fill_null(b""))
        is_valid = np.array(id_lists.is_valid())
        is_valid[
            np.searchsorted(row_offsets, np.flatnonzero(token_bytes.is_null()), "right")
            - 1
        ] = False
        return [
            pc.if_else(
                is_valid,
                from_utf8_buffer(data, byte_offsets[row_offsets], pa.large_binary()),
                None,
            )
        ]

    return with_computed_columns(df, decode_batch, "decoded binary", ids_col)


def encode_for_editing(
    docs: DataFrame, vocabulary: BpeVocabulary, text_col: str = "text"
) -> DataFrame:
    """Like ``encode``, but also add ``last_tokens``, the per-byte DP table used by ``reencode``."""
    empty_state = lit(""), F.array().cast("array<int>")
    return _with_encoding_tables(
        docs, vocabulary, *empty_state, to_valid_text(text_col)
    )


def reencode(
    df: DataFrame, vocabulary: BpeVocabulary, edited_col: str, text_col: str = "text"
) -> DataFrame:
    """Incrementally update ``text_col``, ``ids`` and ``last_tokens`` to match ``edited_col``.

    The result is identical to encoding from scratch, but only the DP entries between the first
    changed byte and the end of the last changed piece are recomputed. Null text is treated as
    empty, and rows without a DP table are encoded in full.
    """
    old_text = when(isnotnull("last_tokens"), to_valid_text(text_col)).otherwise("")
    reencoded = _with_encoding_tables(
        df, vocabulary, old_text, "last_tokens", to_valid_text(edited_col)
    )
    return reencoded.withColumn(text_col, col(edited_col))


def _merge_history(
    ranks: dict, tokens: dict, token: int
) -> list[tuple[bytes, bytes, float]]:
    """Return (first part, last part, next merge rank) for each step of merging a token's bytes."""
    parts = [bytes([value]) for value in tokens[token]]
    steps = []
    while True:
        pair_ranks = [ranks.get(a + b, inf) for a, b in pairwise(parts)]
        steps.append((parts[0], parts[-1], rank := min(pair_ranks, default=inf)))
        if rank == inf:
            return steps
        merge_index = pair_ranks.index(rank)
        parts[merge_index : merge_index + 2] = [tokens[rank]]


def _is_valid_token_pair(
    ranks: dict, history: Callable, first: int, second: int
) -> bool:
    """Check whether two tokens are the BPE encoding of their concatenated bytes.

    Replays both merge histories to see if a merge across the token boundary takes priority.
    """
    left = history(first)
    right = history(second)
    i = 0
    j = 0
    while True:
        (_, tail, left_rank), (head, _, right_rank) = left[i], right[j]
        boundary_rank = ranks.get(tail + head, inf)
        if boundary_rank < left_rank and boundary_rank <= right_rank:
            return False
        if left_rank == right_rank == inf:
            return ranks[head] == second
        i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


def _with_encoding_tables(
    df: DataFrame, vocabulary: BpeVocabulary, *inputs
) -> DataFrame:
    def update_batch(*columns: pa.Array) -> list[pa.Array]:
        encodings = (
            _update_encoding(vocabulary, *[value.as_py() for value in row])
            for row in zip(*columns)
        )
        array_pairs = [
            [np.array(values, np.int32) for values in pair] for pair in encodings
        ]
        return [pa.array(column, pa.list_(pa.int32())) for column in zip(*array_pairs)]

    return with_computed_columns(
        df, update_batch, "ids array<int>, last_tokens array<int>", *inputs
    )


def _update_encoding(
    vocabulary: BpeVocabulary,
    old_text: str,
    old_last_tokens: list | None,
    new_text: str,
) -> tuple:
    """Return the token ids and DP table of ``new_text``, reusing the table of ``old_text``."""
    old_pieces, new_pieces = (
        [p.encode() for p in vocabulary.split(t)] for t in (old_text, new_text)
    )
    old_tables = [
        old_last_tokens[start:end]
        for start, end in pairwise(lengths_to_offsets([*map(len, old_pieces)]))
    ]
    n_leading = _common_prefix_length(old_pieces, new_pieces)
    ids, tables = [], []
    for index, piece in enumerate(new_pieces):
        # Align pieces up to the edit from the start of the text, and later pieces from the end.
        old_index = (
            index if index <= n_leading else index + len(old_pieces) - len(new_pieces)
        )
        table = []
        if 0 <= old_index < len(old_pieces):
            table = old_tables[old_index][
                : _common_prefix_length(old_pieces[old_index], piece)
            ]
        ids += vocabulary.read_back(vocabulary.extend(table, piece), piece)
        tables += table
    return ids, tables


def _encode(vocabulary: BpeVocabulary, texts: pa.Array) -> list[pa.Array]:
    """Encode a batch of texts, deduplicating pieces so that each is encoded only once."""
    pieces = pa.chunked_array(
        pa.array(vocabulary.split(t.as_py()), pa.binary()) for t in texts
    )
    offsets = lengths_to_offsets([len(chunk) for chunk in pieces.chunks])
    pieces = pieces.combine_chunks().dictionary_encode()
    sort_order = pc.sort_indices(pieces.dictionary).to_numpy()
    ids = _encode_sorted(vocabulary, np.asarray(pieces.dictionary.take(sort_order)))
    return [
        gather_and_concat_lists(
            ids.take(np.argsort(sort_order)), pieces.indices, offsets
        )
    ]


def _encode_sorted(vocabulary: BpeVocabulary, pieces: Iterable[bytes]) -> pa.Array:
    """Encode sorted pieces, reusing DP entries for the prefix shared with the previous piece."""
    ids = array("i")
    offsets = array("i", [0])
    table = []
    previous = b""
    for piece in pieces:
        del table[_common_prefix_length(previous, piece) :]
        ids.fromlist(vocabulary.read_back(vocabulary.extend(table, piece), piece))
        offsets.append(len(ids))
        previous = piece
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    n_shared = 0
    for a, b in zip(first, second):
        if a != b:
            break
        n_shared += 1
    return n_shared
