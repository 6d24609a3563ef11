"""Customer reports. A person is identified by ``customer_unique_id`` across all their accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    months_between,
    shiftright,
    trunc,
)

from starmill.functions.numbers import percent, total
from starmill.functions.text import blank_to_null, is_not_blank
from starmill.operators.components import connected_components
from starmill.operators.joins import lookup_join
from starmill.operators.quantiles import quantile_position, compute_order_statistics
from starmill.reports.measures import order_and_revenue_aggregates
from starmill.sources.scratch import materialize
from starmill.star.sales import Sales

PERSON_ID_COLUMN = "customer_unique_id"

# HyperLogLog sketches with 2^14 buckets take at most about 8 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_cohorts(sales: Sales) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    cohort_window = Window.partitionBy("cohorte").orderBy("mois_ecoules")
    return (
        sales.orders(PERSON_ID_COLUMN, "full_date", "ca")
        .filter(isnotnull(PERSON_ID_COLUMN))
        .groupBy(PERSON_ID_COLUMN, trunc("full_date", "month").alias("month"))
        .agg(total("ca").alias("ca"))
        .withColumn(
            "cohorte", F.min("month").over(Window.partitionBy(PERSON_ID_COLUMN))
        )
        .groupBy(
            "cohorte",
            months_between("month", "cohorte").cast("int").alias("mois_ecoules"),
        )
        .agg(count("*").alias("nb_personnes"), total("ca").alias("ca"))
        .withColumn("taille_cohorte", first("nb_personnes").over(cohort_window))
        .withColumn("retention_pct", percent("nb_personnes", "taille_cohorte"))
        .select(
            "cohorte",
            "mois_ecoules",
            "nb_personnes",
            "taille_cohorte",
            "retention_pct",
            "ca",
        )
    )


def compute_rfm_metrics(sales: Sales) -> DataFrame:
    """Compute each person's days since last purchase, order count and total spend."""
    person_metrics = materialize(
        sales.orders(PERSON_ID_COLUMN, "full_date", "ca")
        .groupBy(PERSON_ID_COLUMN)
        .agg(F.max("full_date").alias("last_day"), *order_and_revenue_aggregates())
    )
    as_of_date = lit(person_metrics.agg(F.max("last_day")).first()[0]).cast("date")
    recency = datediff(as_of_date, "last_day").alias("recence_jours")
    return person_metrics.filter(isnotnull(PERSON_ID_COLUMN)).select(
        PERSON_ID_COLUMN, recency, "nb_commandes", "ca"
    )


def compute_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value by quintile, from 1 (worst) to 5 (best).

    Each score is 1 plus the number of exact quintile boundaries exceeded, with recency negated.
    Comparing against twelve boundaries avoids three global rankings.
    """
    metric_exprs = {
        "score_r": "-recence_jours",
        "score_f": "nb_commandes",
        "score_m": "ca * 100",
    }
    values = ", ".join(
        f"'{score}', bigint({metric_expr})"
        for score, metric_expr in metric_exprs.items()
    )
    quintiles = compute_order_statistics(
        rfm_metrics.selectExpr(
            f"stack({len(metric_exprs)}, {values}) AS (score, merit)"
        ),
        ["score"],
        "merit",
        bins=[shiftright("merit", 12)],
        **{f"quintile_{k}": quantile_position(k, 5) for k in range(1, 5)},
    )
    boundaries = {score: values for score, *values in quintiles.collect()}

    def build_score_column(score: str) -> Column:
        comparisons = [
            f"int({metric_exprs[score]} > {boundary})"
            for boundary in boundaries.get(score, [])
        ]
        return expr(" + ".join(["1", *comparisons]))

    return rfm_metrics.withColumns(
        {score: build_score_column(score) for score in metric_exprs}
    )


def buyer_sketches(sales: Sales) -> DataFrame:
    """Build fixed-size, mergeable HyperLogLog sketches of orders and buyers by month and state."""
    month = trunc("full_date", "month").alias("mois_achat")
    return (
        sales.orders(
            "full_date", "etat_client", "order_id", PERSON_ID_COLUMN, "nb_lignes"
        )
        .groupBy(month, col("etat_client").alias("etat"))
        .agg(
            F.sum("nb_lignes").alias("nb_lignes"),
            hll_sketch_agg("order_id", _SKETCH_BITS).alias("commandes"),
            hll_sketch_agg(PERSON_ID_COLUMN, _SKETCH_BITS).alias("personnes"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders and buyers by month, state, both and overall."""
    grouping_level = expr(
        "elt(int(grouping_id()) + 1, 'month_state', 'month', 'state', 'all') AS niveau"
    )
    return (
        sketches.cube("mois_achat", "etat")
        .agg(
            grouping_level,
            F.sum("nb_lignes").alias("nb_lignes"),
            hll_sketch_estimate(hll_union_agg("commandes")).alias("nb_commandes"),
            hll_sketch_estimate(hll_union_agg("personnes")).alias("nb_personnes"),
        )
        .select(
            "niveau", "mois_achat", "etat", "nb_lignes", "nb_commandes", "nb_personnes"
        )
    )


def resolve_identity_groups(account_rows: DataFrame) -> DataFrame:
    """Group accounts that have ever shared a person id, directly or transitively.

    Each account maps to the graph node of its minimum person id. Only accounts with multiple ids
    add edges, so the iterative connected components step runs on a small subset of the data.
    """
    account_person_ids = account_rows.filter(is_not_blank("customer_id")).select(
        "customer_id", blank_to_null(PERSON_ID_COLUMN).alias("person")
    )
    account_nodes = materialize(
        account_person_ids.groupBy("customer_id").agg(F.min("person").alias("node"))
    )
    edges = lookup_join(account_person_ids, account_nodes, "customer_id").filter(
        "person != node"
    )
    components = materialize(
        connected_components(
            materialize(edges.selectExpr("node AS a", "person AS b").distinct())
        )
    )
    sizes = components.groupBy("component").agg(count("*").alias("n_linked"))
    accounts = lookup_join(
        account_nodes, lookup_join(components, sizes, "component"), "node", "left"
    ).selectExpr(
        "customer_id",
        "coalesce('person ' || coalesce(component, node), 'account ' || customer_id) AS buyer",
        "coalesce(n_linked, int(node IS NOT NULL)) AS n_person_ids",
    )
    groups = accounts.groupBy("buyer").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("n_accounts")
    )
    grouped_accounts = lookup_join(accounts, groups, "buyer")
    return grouped_accounts.select(
        "customer_id", "group_id", "n_accounts", "n_person_ids"
    )
