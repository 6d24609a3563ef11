"""Explanatory regression models for delivery times and review scores."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmill.operators.ridge import fit_two_way_ridge
from starmill.session import create_local_dataframe, union_by_name
from starmill.sources.scratch import materialize
from starmill.star.sales import Sales

# Maps each score model term to its per-order integer SQL expression and its scale factor.
_SCORE_TERMS = {
    "est_en_retard": ("int(retard_livraison > 0)", 1),
    "jours_de_retard": ("greatest(retard_livraison, 0)", 1),
    "nb_articles": ("nb_lignes", 1),
    "total_prix": ("total_prix * 100", 100),
    "total_port": ("total_port * 100", 100),
}


def delay_effects(sales: Sales, penalty: float = 10.0) -> DataFrame:
    """Estimate delivery time per seller and per customer state, each adjusted for the other.

    The ridge penalty shrinks estimates based on few order lines towards the overall mean.
    """
    cells = materialize(
        sales.lines("seller_id", "etat_client", "delai_livraison")
        .toDF("a", "b", "days")
        .filter("days >= 0 AND b IS NOT NULL")
        .groupBy("a", "b")
        .agg(count("*").alias("n"), F.sum("days").alias("days"))
    )
    mean_days = F.sum("days") / F.sum("n")
    overall_mean = cells.agg(mean_days).first()[0] or 0.0
    centred = cells.withColumn("total", col("days") - overall_mean * col("n"))
    effects = fit_two_way_ridge(centred, penalty)
    return union_by_name(
        cells.groupBy(factor)
        .agg(F.sum("n").alias("nb_lignes"), mean_days.alias("raw_days"))
        .join(effect, factor)
        .select(
            lit(kind).alias("kind"),
            col(factor).alias("member"),
            "nb_lignes",
            "raw_days",
            (col("effect") + overall_mean).alias("adjusted_days"),
        )
        for kind, factor, effect in zip(("seller", "state"), "ab", effects, strict=True)
    )


def score_factors(sales: Sales) -> DataFrame:
    """Fit a least-squares regression of review score on order lateness, size, price and freight.

    A single pass sums the terms and their cross products as exact integers. The normal equations
    are then solved in rational arithmetic, so singularity detection depends on neither summation
    order nor a tolerance.
    """
    exprs = [*(expr for expr, _ in _SCORE_TERMS.values()), "note_avis"]
    indices = range(len(exprs))
    orders = (
        sales.orders(
            "note_avis", "retard_livraison", "nb_lignes", "total_prix", "total_port"
        )
        .filter("note_avis BETWEEN 1 AND 5 AND retard_livraison IS NOT NULL")
        .selectExpr(*[f"CAST({exprs[i]} AS decimal(18,0)) AS x{i}" for i in indices])
    )
    pairs = combinations_with_replacement(indices, 2)
    moments = orders.selectExpr(
        "count(*) AS n",
        *[f"coalesce(sum(x{i}), 0) AS x{i}" for i in indices],
        *[f"coalesce(sum(x{i} * x{j}), 0) AS x{i}_{j}" for i, j in pairs],
    ).first()
    n = moments.n
    sums = [int(moments[f"x{i}"]) for i in indices]
    scatter = [
        [
            n * int(moments[f"x{min(i, j)}_{max(i, j)}"]) - sums[i] * sums[j]
            for j in indices
        ]
        for i in indices
    ]
    *equations, (*covariances, variance) = scatter
    slopes = _solve_exactly(equations) if variance else None

    if slopes is None:
        rows = [(term, None, None, None, n) for term in ("intercept", *_SCORE_TERMS)]
    else:
        r_squared = float(
            sum(s * c for s, c in zip(slopes, covariances, strict=True)) / variance
        )
        intercept = (
            sums[-1] - sum(s * x for s, x in zip(slopes, sums[:-1], strict=True))
        ) / n
        rows = [("intercept", float(intercept), None, r_squared, n)]
        for i, (term, (_, scale)) in enumerate(_SCORE_TERMS.items()):
            standardized = float(slopes[i]) * sqrt(scatter[i][i] / variance)
            rows.append((term, float(slopes[i] * scale), standardized, r_squared, n))
    fit_ddl = "coefficient double, standardized double, r_squared double"
    return create_local_dataframe(
        orders.sparkSession, rows, f"term string, {fit_ddl}, n_orders bigint"
    )


def _solve_exactly(equations: list[list[int]]) -> list[Fraction] | None:
    """Solve normal equations given as an augmented matrix. Return ``None`` if singular."""
    rows = [[Fraction(value) for value in equation] for equation in equations]
    for i in range(len(rows)):
        if rows[i][i] == 0:
            return None
        pivot = [value / rows[i][i] for value in rows[i]]
        rows = [
            [x - row[i] * p for x, p in zip(row, pivot, strict=True)] for row in rows
        ]
        rows[i] = pivot
    return [row[-1] for row in rows]
