"""Bloom filters for pre-filtering rows by key before a join shuffles them.

A filter is a table of 64-bit words, built by an aggregation. Each key sets a few bits of one word,
so testing a row takes one broadcast lookup. There are no false negatives. The false positive rate
is 1-2%, rising to about 20% at maximum capacity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

BITS_PER_KEY = 4
KEYS_PER_WORD = 6
# Size limit for a broadcast filter, and the key count above which it is not selective enough.
MAX_WORDS = 1 << 20
MAX_KEYS = 16 * MAX_WORDS


@dataclass(frozen=True)
class BloomFilter:
    """Filters rows by key. Key column names must match those the filter was built from."""

    words: DataFrame
    match: Column

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key may be in the filter, including false positives."""
        return df.join(broadcast(self.words), self.match, "semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(broadcast(self.words), self.match, "anti")


def build_bloom_filter(keys_df: DataFrame, on: Sequence[str]) -> BloomFilter | None:
    """Build a Bloom filter over the keys, or return ``None`` if there are more than ``MAX_KEYS``.

    This triggers a count, so ``keys_df`` should preferably be file-backed.
    """
    n_keys = keys_df.count()
    if n_keys > MAX_KEYS:
        return None
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    # Cast to string so that integers of different widths hash to the same value.
    key_hash = f"xxhash64({', '.join(f'string({column})' for column in on)})"
    word_index = f"pmod(shiftright({key_hash}, {6 * BITS_PER_KEY}), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    words = keys_df.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return BloomFilter(
        words, expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    )
