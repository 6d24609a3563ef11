"""Build the geography dimension by aggregating geolocation points to one row per zip prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, floor

from starmill.functions.numbers import integer_divide
from starmill.functions.text import is_not_blank
from starmill.operators.quantiles import quantile_position, compute_order_statistics
from starmill.schemas import Table
from starmill.sources.scratch import materialize
from starmill.star.dimensions import address

DIM_GEOGRAPHY = Table(
    "dim_geography",
    dict(
        code_postal="string",
        n_rows="bigint",
        n_points="bigint",
        lat="double",
        lng="double",
        ville="string",
        etat="string",
    ),
    natural_key=("code_postal",),
)

# The median search starts with bins of about 110 m and refines them if they hold too many points.
_BIN_WIDTHS_DEGREES = (1e-3, 1e-8, 1e-13)


def clean_address_points(geolocation: DataFrame) -> DataFrame:
    """Deduplicate and clean the points; ``located`` flags coordinates within the valid range."""
    return materialize(
        geolocation.filter(is_not_blank("geolocation_zip_code_prefix"))
        .distinct()
        .select(
            *address("geolocation"),
            expr("geolocation_lat AS lat"),
            expr("geolocation_lng AS lng"),
            expr(
                "abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 AS located"
            ),
        )
    )


def compute_prefix_centres(points: DataFrame) -> DataFrame:
    """Compute each zip prefix's median latitude and longitude, which are robust to outliers."""
    axes = ["lat", "lng"]
    coordinates = points.filter("located").unpivot(
        "code_postal", axes, "axis", "degrees"
    )
    median_bounds = compute_order_statistics(
        coordinates,
        ["code_postal", "axis"],
        "degrees",
        bins=[floor(col("degrees") / width) for width in _BIN_WIDTHS_DEGREES],
        low=quantile_position(1, 2),
        high=lambda size: integer_divide(size, 2) + 1,
    )
    return median_bounds.groupBy("code_postal").agg(
        *[
            expr(f"max(IF(axis = '{axis}', (low + high) / 2, NULL)) AS {axis}")
            for axis in axes
        ]
    )


def conform_geography(geolocation: DataFrame) -> DataFrame:
    """Return one row per zip prefix with its centre and its most frequent city and state."""
    points = clean_address_points(geolocation)

    def most_frequent(field: str) -> Column:
        sort_key = (
            f"IF(field = '{field}' AND name IS NOT NULL, struct(-n_rows, name), NULL)"
        )
        return expr(f"min({sort_key}).name AS {field}")

    prefix_stats = (
        points.unpivot(["code_postal", "located"], ["ville", "etat"], "field", "name")
        .groupBy("code_postal", "field", "name")
        .agg(count("*").alias("n_rows"), count_if("located").alias("n_points"))
        .groupBy("code_postal")
        .agg(
            expr("sum(IF(field = 'etat', n_rows, 0)) AS n_rows"),
            expr("sum(IF(field = 'etat', n_points, 0)) AS n_points"),
            most_frequent("ville"),
            most_frequent("etat"),
        )
    )
    return prefix_stats.join(
        compute_prefix_centres(points), "code_postal", "left"
    ).select(*DIM_GEOGRAPHY.columns)
