"""Exact co-occurrence counts of frequent item pairs in baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    desc,
    row_number,
    sort_array,
)

from starmill.operators.joins import lookup_join
from starmill.sources.scratch import materialize

_PAIR_COLUMNS = ("a", "b", "n_a", "n_b")


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile: int = 64
) -> DataFrame:
    """Find item pairs ``a < b`` that co-occur in at least ``min_baskets`` baskets.

    Takes distinct ``(basket, item)`` rows and returns ``a, b, n_a, n_b, n_both``.

    Infrequent items are pruned first. For each item, the ``min_baskets - 1`` largest baskets with
    more than ``tile`` items are then deferred, so that huge baskets are excluded from candidate
    generation. No frequent pair is missed, since its smallest shared basket is deferred for
    neither item. Deferred baskets are added to the counts by a lookup join.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("n"))
        .filter(f"n >= {min_baskets}")
    )
    basket_items = lookup_join(basket_items, frequent_items, "item")
    basket_sizes = (
        basket_items.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    basket_items = materialize(lookup_join(basket_items, basket_sizes, "basket"))

    large_basket_items = basket_items.filter(f"size > {tile}")
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred_baskets = (
        large_basket_items.withColumn("place", row_number().over(largest_first))
        .filter(f"place < {min_baskets}")
        .groupBy("item")
        .agg(sort_array(collect_list("basket")).alias("deferred"))
    )
    candidate_items = (
        lookup_join(basket_items, deferred_baskets, "item", "left")
        .withColumn("deferred", coalesce("deferred", array()))
        .filter("NOT array_contains(deferred, basket)")
    )
    deferred_lookups = (
        _count_candidate_pairs(candidate_items, tile)
        .selectExpr("*", "explode_outer(array_union(deferred_a, deferred_b)) AS basket")
        .selectExpr("*", "IF(array_contains(deferred_a, basket), b, a) AS item")
    )
    return (
        lookup_join(deferred_lookups, large_basket_items, ["basket", "item"], "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("n_proposed") + count("size")).alias("n_both"))
        .filter(f"n_both >= {min_baskets}")
    )


def _count_candidate_pairs(basket_items: DataFrame, tile: int) -> DataFrame:
    """Count item pairs with a tiled self-join, which spreads large baskets across tasks."""
    n_tiles = f"ceil(size / {tile})"

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return basket_items.selectExpr(
            "basket",
            f"item AS {side}",
            f"n AS n_{side}",
            f"deferred AS deferred_{side}",
            f"pmod(xxhash64(item), {n_tiles}) AS tile_{side}",
            f"explode(sequence(0L, {n_tiles} - 1)) AS tile_{other_side}",
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["basket", "tile_a", "tile_b"])
        .filter("a < b")
        .groupBy(*_PAIR_COLUMNS, "deferred_a", "deferred_b")
        .agg(count("*").alias("n_proposed"))
    )
