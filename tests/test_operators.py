"""Compare each operator with a brute-force implementation on small datasets with a hot key."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, shiftright

from starmill.operators import keys, quantiles, windows
from starmill.operators.as_of import as_of_join
from starmill.operators.components import connected_components
from starmill.operators.constraints import ConstraintViolation, enforce
from starmill.operators.dedup import deduplicate_and_drop_conflicts
from starmill.operators.joins import lookup_join
from starmill.operators.pairs import find_frequent_pairs
from starmill.operators.quantiles import quantile_position, compute_order_statistics
from starmill.operators.repeat import repeat_rows
from starmill.operators.ridge import fit_two_way_ridge
from starmill.schemas import Table
from starmill.session import create_local_dataframe
from tests.support import to_multiset


@pytest.fixture
def rng():
    return Random(7)


def skewed(rng, n_keys: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(n_keys)


def test_deduplicate_removes_exact_duplicates_and_drops_conflicting_keys(spark):
    rows = [
        *[("copies", "a", None)] * 3,
        *[("moved null", "a", None), ("moved null", None, "a")],
        *[("empty text", "", "a"), ("empty text", None, "a")],
        *[("moved letter", "ab", "c"), ("moved letter", "a", "bc")],
        *[("outvoted", "a", "b")] * 5 + [("outvoted", "a", "B")],
        ("all null", None, None),
    ]
    deduplicated_df = deduplicate_and_drop_conflicts(
        create_local_dataframe(spark, rows, "id string, x string, y string"), ["id"]
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [("copies", "a", None), ("all null", None, None)]
    )


def test_lookup_join_matches_null_to_null_but_not_to_empty_string(spark):
    df = create_local_dataframe(spark, [("a",), ("",), (None,)], "id string")
    lookup_df = create_local_dataframe(spark, [("a", 1), (None, 2)], "id string, n int")
    assert to_multiset(lookup_join(df, lookup_df, "id", "left")) == to_multiset(
        [("a", 1), ("", None), (None, 2)]
    )


PARENT = Table(
    "parent", dict(parent_key="bigint", name="string"), "parent_key", ("name",)
)
CHILD = Table(
    "child",
    dict(
        child_key="bigint", id="string", position="int", parent_key="bigint", size="int"
    ),
    primary_key="child_key",
    natural_key=("id", "position"),
    required=("size",),
    parents=(PARENT,),
)


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    names_df = spark.range(2 * keys.NUM_KEY_BUCKETS).selectExpr("string(id) AS name")
    partitioned_dfs = (names_df.repartition(3), names_df.orderBy(desc("name")))
    first, second = (
        dict(keys.with_surrogate_key(df, PARENT).collect()) for df in partitioned_dfs
    )
    assert first == second
    assert len(set(first.values())) == len(first)
    assert 0 < min(first.values()) and max(first.values()) <= keys.KEYS_PER_RANGE


def test_subsequent_loads_preserve_and_never_reuse_surrogate_keys(spark):
    df = create_local_dataframe(spark, [(5, "old"), (None, "new")], PARENT.schema)
    metadata = {}
    keyed_dfs = [
        keys.fill_missing_surrogate_keys(df, PARENT, metadata).select(
            "name", "parent_key"
        )
        for _ in "ab"
    ]
    first, second = (dict(keyed_df.collect()) for keyed_df in keyed_dfs)
    assert first["old"] == second["old"] == 5
    assert keys.KEYS_PER_RANGE < first["new"] < second["new"]


@pytest.mark.parametrize(
    ("added", "broken"),
    [
        ((3, "b", 1, None, 1), None),
        ((1, "b", 1, 1, 1), "child primary key (child_key)"),
        ((3, "a", 1, 1, 1), "child unique key (id, position)"),
        (
            (3, "b", 1, 1, None),
            "child required columns (child_key, id, position, size)",
        ),
        ((3, "b", 1, 2, 1), "child foreign key (parent_key)"),
    ],
)
def test_enforce_reports_violated_constraint_by_name(spark, added, broken):
    rows_by_table = {
        PARENT: [(1, "p")],
        CHILD: [(1, "a", 1, 1, 1), (2, "a", 2, 1, 1), added],
    }

    def read_table(table):
        return create_local_dataframe(spark, rows_by_table[table], table.schema)

    if broken is None:
        enforce(read_table, [PARENT, CHILD])
    else:
        with pytest.raises(ConstraintViolation) as exc_info:
            enforce(read_table, [CHILD])
        assert exc_info.value.broken == {broken: 1}


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates_match_brute_force(spark, rng, sliced):
    rows = [
        (skewed(rng, 4), n, rng.choice([None, *range(-3, 9)])) for n in range(-40, 80)
    ]
    actual_df = windows.with_running(
        create_local_dataframe(spark, rows, "g int, n int, x int"),
        ["g"],
        ["n"],
        shiftright("n", 3) if sliced else None,
        total=windows.sum_before("x"),
        highest=windows.max_before("x"),
        lowest=windows.min_after("x"),
    )
    expected = []
    for g, n, x in rows:
        preceding = [y for h, m, y in rows if h == g and m < n and y is not None]
        following = [y for h, m, y in rows if h == g and m > n and y is not None]
        expected.append(
            (
                g,
                n,
                x,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize("max_whole_group", [10, 1000])
def test_as_of_join_selects_latest_version_at_or_before_timestamp(
    spark, rng, hot_from, max_whole_group
):
    hot_from(max_whole_group)
    timestamps = [datetime(2017, 1, 1) + timedelta(minutes=25 * n) for n in range(20)]
    version_starts = {(skewed(rng, 4), rng.choice(timestamps)) for _ in range(20)} | {
        (1, None)
    }
    versions = [
        (key, ts, rng.choice([None, *range(50)]))
        for key, ts in sorted(version_starts, key=str)
    ]
    rows = [(skewed(rng, 6), rng.choice(timestamps), n) for n in range(90)]

    def get_value_as_of(key, ts):
        candidates = [
            (start or datetime.min, v)
            for k, start, v in versions
            if k == key and (not start or start <= ts)
        ]
        return max(candidates)[1] if candidates else None

    actual_df = as_of_join(
        create_local_dataframe(spark, rows, "key int, moment timestamp_ntz, n int"),
        create_local_dataframe(
            spark, versions, "key int, moment timestamp_ntz, value int"
        ),
        "key",
        "moment",
    )
    assert to_multiset(actual_df.select("n", "value")) == to_multiset(
        (n, get_value_as_of(key, ts)) for key, ts, n in rows
    )


@pytest.mark.parametrize("max_sorted_rows", [5, 1000])
def test_order_statistics_match_full_sort(spark, rng, monkeypatch, max_sorted_rows):
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", max_sorted_rows)
    rows = [
        (skewed(rng, 5), rng.choice([None, 7, rng.randrange(-99, 99)]))
        for _ in range(300)
    ]
    rows += [(None, 3), (8, None)]
    actual_df = compute_order_statistics(
        create_local_dataframe(spark, rows, "g int, x int"),
        ["g"],
        "x",
        bins=[shiftright("x", 6), shiftright("x", 3)],
        median=quantile_position(1, 2),
        tail=quantile_position(9, 10),
    )
    groups = {
        g: sorted(x for h, x in rows if h == g and x is not None) for g, _ in rows
    }
    assert to_multiset(actual_df) == to_multiset(
        (g, values[ceil(len(values) / 2) - 1], values[ceil(9 * len(values) / 10) - 1])
        for g, values in groups.items()
        if values
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_frequent_pairs_match_brute_force(spark, rng, min_baskets):
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in [28, 25, 12, 9, *[1, 2, 3, 5] * 8]
    ]
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    df = create_local_dataframe(spark, basket_items, "basket int, item int")
    actual_df = find_frequent_pairs(df, min_baskets, tile=4)
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert to_multiset(actual_df) == to_multiset(
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark, rng):
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, n) for n in range(1001, 1200)],
        (-1, -2),
        (-2, -1),
    ]
    labels_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels_df.collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(range(1000, 1200)),
    ]


@pytest.mark.parametrize("max_direct_levels", [1, 10])
def test_ridge_effects_match_dense_solution(spark, rng, max_direct_levels):
    a_levels = [f"a{n}" for n in range(8)]
    b_levels = ["b0", "b1", "b2"]
    observations = [
        (a_levels[skewed(rng, 8)], rng.choice(b_levels), rng.gauss(0, 5))
        for _ in range(120)
    ]
    cells_df = (
        create_local_dataframe(spark, observations, "a string, b string, y double")
        .groupBy("a", "b")
        .agg(count("*").alias("n"), F.sum("y").alias("total"))
    )
    a_effects_df, b_effects_df = fit_two_way_ridge(cells_df, 10.0, max_direct_levels)

    levels = a_levels + b_levels
    design_matrix = np.array(
        [[level in (a, b) for level in levels] for a, b, _ in observations], dtype=float
    )
    rhs = design_matrix.T @ [y for *_, y in observations]
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 10 * np.eye(len(levels)), rhs
    )
    actual = dict(a_effects_df.collect() + b_effects_df.collect())
    assert actual == pytest.approx(dict(zip(levels, expected, strict=True)), abs=1e-8)


def test_rows_are_repeated_across_chunks(spark):
    counts_df = create_local_dataframe(
        spark, [("a", 0), ("b", 1), ("c", 10), (None, 11)], "x string, n bigint"
    )
    assert to_multiset(repeat_rows(counts_df, "n", chunk=5)) == {
        ("b",): 1,
        ("c",): 10,
        (None,): 11,
    }
