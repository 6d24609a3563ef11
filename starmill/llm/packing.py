"""Pack chunks into as few sequences as possible using the minimum bin slack heuristic.

Each sequence starts with the longest remaining chunk. A subset-sum table, stored as an integer
bitset, then selects the lengths that best fill the remaining capacity, and those are removed.

Chunks of equal length are interchangeable, so the planner needs only a length histogram and repeats
each packing pattern while enough chunks remain. The plan size therefore depends on the capacity
rather than the corpus size, and the result is equivalent to packing the whole corpus at once. Spark
ranks the chunks within each length and joins each rank to its slot in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from starmill.operators.windows import sum_before, with_running
from starmill.session import create_local_dataframe
from starmill.sources.scratch import materialize

_SLOT_SCHEMA = (
    "length bigint, first_turn bigint, n_pieces bigint, "
    "first_sequence bigint, per_sequence bigint, first_offset bigint"
)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Both new columns are null if ``length`` is null or outside 1 to ``capacity``. Every valid row
    gets its own position, including duplicates. Chunks of equal length are ordered by a hash of
    their columns, so the result does not depend on partitioning. Other columns are shuffled once
    and preserved, unless an output column has the same name.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    length_counts = (
        chunks.filter(col("length").between(1, capacity)).groupBy("length").count()
    )
    counts = dict(length_counts.collect())
    slots = create_local_dataframe(
        chunks.sparkSession, _plan_slots(counts, capacity), _SLOT_SCHEMA
    )

    hashable_df = chunks.drop(
        *[name for name, dtype in chunks.dtypes if "map<" in dtype]
    )
    row_hash = xxhash64(*[col(f"`{name}`") for name in hashable_df.columns])
    hashed_df = chunks.select(
        struct("*").alias("row"), "length", row_hash.alias("draw")
    )
    # Lengths can be heavily skewed, so rank n chunks in about sqrt(n) hash buckets.
    hash_bucket = shiftright(
        "draw", 63 - max(counts.values(), default=0).bit_length() // 2
    )
    ranked_df = with_running(
        hashed_df, ["length"], ["draw"], hash_bucket, turn=sum_before(lit(1))
    )

    rank_in_slot = col("turn") - col("first_turn")
    in_slot = (
        (ranked_df["length"] == slots["length"])
        & (rank_in_slot >= 0)
        & (rank_in_slot < col("n_pieces"))
    )
    return ranked_df.join(broadcast(slots), in_slot, "left").selectExpr(
        "row.*",
        "first_sequence + (turn - first_turn) DIV per_sequence AS sequence_id",
        "first_offset + (turn - first_turn) % per_sequence * row.length AS offset",
    )


def assemble(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``.

    Each group holds at most one sequence's tokens. Unassigned chunks are dropped.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern and its sequence count, given the chunk counts by length.

    Each pattern either exhausts one of its lengths or leaves fewer than half of those chunks and
    fewer than fit in a sequence. This bounds the plan at about four patterns per unit of capacity.
    """
    remaining = +Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        pattern = _find_fullest_pattern(remaining, capacity)
        repeats = min(remaining[length] // n for length, n in pattern.items())
        remaining -= Counter({length: n * repeats for length, n in pattern.items()})
        yield pattern, repeats


def _find_fullest_pattern(remaining: Counter, capacity: int) -> Counter:
    """Find the minimum-slack pattern, trying long chunks first to save short ones for gaps."""
    max_length = next(iter(remaining))
    free_capacity = capacity - max_length
    capacity_mask = (2 << free_capacity) - 1
    # Bit n of ``subset_sums`` is set if some subset of the chunks considered so far sums to n.
    subset_sums, history = 1, []
    for length, n_remaining in remaining.items():
        for _ in range(
            min(n_remaining - (length == max_length), free_capacity // length)
        ):
            history.append((length, subset_sums))
            subset_sums |= subset_sums << length & capacity_mask
        if subset_sums >> free_capacity:
            break
    pattern = Counter([max_length])
    target_sum = subset_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> target_sum & 1:
            pattern[length] += 1
            target_sum -= length
    return pattern


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the rank range assigned to each length in each pattern. This table is broadcast."""
    n_assigned, n_sequences = Counter(), 0
    for pattern, repeats in plan_packing_patterns(counts, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, n_assigned[length], n * repeats, n_sequences, n, offset
            n_assigned[length] += n * repeats
            offset += n * length
        n_sequences += repeats
