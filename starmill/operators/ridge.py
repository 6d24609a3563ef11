"""Ridge regression on two categorical factors of arbitrary cardinality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmill.operators.joins import lookup_join
from starmill.session import create_local_dataframe
from starmill.sources.scratch import materialize

MAX_DIRECT_LEVELS = 96
_TOLERANCE = 1e-10


def fit_two_way_ridge(
    cells: DataFrame, penalty: float, max_direct_levels: int = MAX_DIRECT_LEVELS
) -> tuple[DataFrame, DataFrame]:
    """Fit the effects of factors ``a`` and ``b`` by least squares with an L2 ``penalty``.

    ``cells`` holds the observation count ``n`` and sum ``total`` for each ``a, b`` pair.
    Given the effects of ``b``, those of ``a`` are regularized means, so ``a`` is eliminated first;
    it should be the factor with more levels. The remaining system is solved directly if ``b``
    has few levels, and by distributed conjugate gradients otherwise.
    """
    levels = [
        level for (level,) in cells.select("b").distinct().take(max_direct_levels + 1)
    ]
    if len(levels) <= max_direct_levels:
        b_effects = _solve_directly(cells, penalty, levels)
    else:
        b_effects = _solve_iteratively(cells, penalty)
    return (
        _compute_a_effects(
            lookup_join(cells, b_effects, "b"), "total - n * effect", penalty
        ),
        b_effects,
    )


def _compute_a_effects(
    cells: DataFrame, residual_expr: str, penalty: float
) -> DataFrame:
    regularized_mean = F.sum(expr(residual_expr)) / (F.sum("n") + penalty)
    return cells.groupBy("a").agg(regularized_mean.alias("effect"))


def _solve_directly(cells: DataFrame, penalty: float, levels: list[str]) -> DataFrame:
    """Aggregate the normal equations for ``levels`` in one pass and solve them on the driver."""
    spark = cells.sparkSession
    cross_terms = [
        f"sum(cell.n / weight * coalesce(met[{i}].n, 0))" for i in range(len(levels))
    ]
    level_indices = create_local_dataframe(
        spark, enumerate(levels), "level int, b string"
    )
    equations = (
        cells.join(level_indices, "b")
        .groupBy("a")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(level, struct(n, total)))) AS met"
            ),
            (F.sum("n") + float(penalty)).alias("weight"),
            F.sum("total").alias("a_total"),
        )
        .selectExpr("*", "explode(met) AS (level, cell)")
        .groupBy("level")
        .agg(
            expr("sum(cell.n)"),
            expr("sum(cell.total - cell.n * a_total / weight)"),
            *map(expr, cross_terms),
        )
        .collect()
    )
    matrix = np.array(sorted(equations), dtype=float).reshape(
        len(levels), len(levels) + 3
    )
    effects = np.linalg.solve(
        np.diag(matrix[:, 1] + penalty) - matrix[:, 3:], matrix[:, 2]
    )
    return create_local_dataframe(
        spark, zip(levels, effects.tolist(), strict=True), "b string, effect double"
    )


def _solve_iteratively(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve by preconditioned conjugate gradients, with each vector as a column keyed by level."""

    def sum_residuals_by_b(
        df: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        fitted = lookup_join(df, _compute_a_effects(df, value_expr, penalty), "a")
        return fitted.groupBy("b").agg(
            expr(f"sum({value_expr} - n * effect) AS {output_col}")
        )

    weights = cells.groupBy("b").agg((F.sum("n") + float(penalty)).alias("weight"))
    state = weights.join(
        sum_residuals_by_b(cells, "total", "residual"), "b"
    ).selectExpr("*", "0D AS solution", "residual / weight AS direction")
    squared_residual = expr("sum(residual * residual / weight)")
    error = state.agg(squared_residual).first()[0]
    error_threshold = max(error, 1.0) * _TOLERANCE**2
    while error > error_threshold:
        cells_with_direction = lookup_join(cells, state.select("b", "direction"), "b")
        state = materialize(
            state.join(
                sum_residuals_by_b(cells_with_direction, "n * direction", "response"),
                "b",
            ).withColumn("response", col("response") + penalty * col("direction"))
        )
        step_size = error / state.agg(expr("sum(direction * response)")).first()[0]
        state = state.withColumns(
            {
                "solution": col("solution") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("response"),
            }
        ).drop("response")
        previous_error = error
        error = state.agg(squared_residual).first()[0]
        direction = expr("residual / weight") + error / previous_error * col(
            "direction"
        )
        state = state.withColumn("direction", direction)
    return state.selectExpr("b", "solution AS effect")
