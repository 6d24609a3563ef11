"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmill.llm.arrays import (
    lengths_to_offsets,
    is_space,
    gather_and_concat_lists,
    offsets_to_segment_ids,
    from_utf8_buffer,
    to_utf8_buffer,
)
from starmill.llm.frames import map_batches, to_valid_text
from starmill.llm.vocabularies import SPLIT_PATTERN

# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class ByteLevelTokenizer:
    """A byte-level BPE encoder that matches the ``tokenizers`` library's ids, many times faster.

    Each distinct word in a batch is encoded once, using ``tiktoken``. Special-token strings are
    treated as plain text, so a document cannot end a sequence or inject a control token.
    """

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_byte_level or pre_tokenizer["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("Only byte-level BPE on unchanged text is supported")
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError("The token ids must be in the order of the merges")
        added_tokens = {token["content"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet()
        self.ranks = {
            token.translate(alphabet).encode("latin-1"): rank
            for token, rank in model["vocab"].items()
            if token not in added_tokens
        }
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int32)
        self.lengths[[*self.ranks.values()]] = [*map(len, self.ranks)]

    @classmethod
    def from_file(cls, path: str | Path) -> ByteLevelTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        data, offsets = to_utf8_buffer(texts)
        word_offsets = np.sort(
            np.concatenate([_word_ends(data), offsets]), kind="stable"
        )
        words = from_utf8_buffer(data, word_offsets).dictionary_encode()
        token_ids = self._encode_words(words.dictionary)
        return gather_and_concat_lists(
            token_ids, words.indices, np.searchsorted(word_offsets, offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words that tokenize independently in one call, then split ids by byte length."""
        data, offsets = to_utf8_buffer(words)
        batch_offsets = np.setdiff1d(offsets, _word_ends(data))
        encoded_batches = map(
            self._encode_text, from_utf8_buffer(data, batch_offsets).to_pylist()
        )
        token_ids = np.concatenate([np.empty(0, np.uint32), *encoded_batches])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.lengths[token_ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, token_ids)

    def _encode_text(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # Fall back to tokenizers: tiktoken's regex fails on about a million consecutive spaces.
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = True
            return np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        settings = dict(
            pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )
        return tiktoken.Encoding("byte-level", **settings)


def chunk_documents(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per chunk.

    Only documents longer than ``max_length`` are split, and only their first chunk may be shorter
    than that. Each row has the ``doc_id``, chunk index (``piece``), token offset in the document
    (``start``), token count (``length``) and token ``ids`` as little-endian uint32 values, the
    format that data loaders memory-map.

    A null or empty text yields only ``end_id``. Null document ids stay null, duplicate rows produce
    duplicate chunks, and columns other than ``doc_id`` and ``text`` are ignored.
    """

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        encoded = tokenizer.encode(texts)
        offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        offsets = offsets + np.arange(len(offsets))
        doc_chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // max_length))
        doc_indices = offsets_to_segment_ids(doc_chunk_offsets)
        chunk_indices = np.arange(doc_chunk_offsets[-1])
        chunk_bounds = np.append(
            0,
            offsets[doc_indices + 1]
            - max_length * (doc_chunk_offsets[doc_indices + 1] - chunk_indices - 1),
        )
        return (
            doc_ids.take(doc_indices),
            chunk_indices - doc_chunk_offsets[doc_indices],
            chunk_bounds[:-1] - offsets[doc_indices],
            np.diff(chunk_bounds),
            from_utf8_buffer(
                token_ids, token_ids.itemsize * chunk_bounds, pa.large_binary()
            ),
        )

    input_df = docs.select("doc_id", to_valid_text("text"))
    schema = f"doc_id {input_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return map_batches(input_df, chunk_batch, schema)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where ASCII whitespace follows known non-whitespace. No token spans these."""
    ends = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    return ends[(data[ends - 1] < 0x80) | ~np.isin(data[ends - 2], _WIDE_SPACE_BYTES)]


def _byte_alphabet() -> dict[int, int]:
    """Return the translation table from byte-level BPE code points to raw bytes.

    Tokenizer files store visible Latin-1 bytes as is and number the rest from U+0100.
    """
    escaped_bytes = [
        value for value in range(256) if value == 0x20 or not chr(value).isprintable()
    ]
    return {0x100 + index: value for index, value in enumerate(escaped_bytes)}
