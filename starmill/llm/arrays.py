"""Represent batches of texts and lists as flat NumPy arrays so that kernels can be vectorized."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(
    data: np.ndarray, offsets: np.ndarray, arrow_type=pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Zero-copy inverse of ``to_utf8_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def gather_and_concat_lists(lists: pa.Array, indices, offsets: np.ndarray) -> pa.Array:
    """Gather ``lists`` at ``indices`` and concatenate them within each segment of ``offsets``."""
    gathered = lists.take(indices)
    value_offsets = lengths_to_offsets(pc.list_value_length(gathered))[offsets]
    return pa.LargeListArray.from_arrays(value_offsets, gathered.flatten())


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts split on ASCII whitespace into dictionary-encoded words."""

    spellings: pa.Array
    # Per word: its index into ``spellings``, its text's index, and its byte offset in the batch.
    codes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        data, offsets = to_utf8_buffer(texts)
        is_whitespace = is_space(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_whitespace[1:] != is_whitespace[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = ~is_whitespace[boundaries[:-1]]
        encoded = from_utf8_buffer(data, boundaries).filter(is_word).dictionary_encode()
        starts = boundaries[:-1][is_word]
        text_indices = offsets_to_segment_ids(np.searchsorted(starts, offsets))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            starts,
            len(texts),
        )

    def count(self, word_selector=slice(None)) -> np.ndarray:
        """Count the words in each text, optionally restricted to ``word_selector``."""
        return np.bincount(self.owners[word_selector], minlength=self.n_texts)

    def total(self, word_values) -> np.ndarray:
        """Sum ``word_values`` (one per dictionary entry) over the words of each text."""
        values = np.asarray(word_values)
        sums = np.bincount(self.owners, values[self.codes], minlength=self.n_texts)
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)
