"""The date dimension. Purchases outside its range are excluded from the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2019, 12, 31)
IN_CALENDAR = f"BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'"

# Date attributes derived from ``full_date``. Weekdays start at Sunday = 1; weeks are ISO weeks.
DAY_ATTRIBUTES = {
    "date_key": "year(full_date) * 10000 + month(full_date) * 100 + day(full_date)",
    "annee": "year(full_date)",
    "trimestre": "quarter(full_date)",
    "mois": "month(full_date)",
    "nom_mois": "date_format(full_date, 'MMMM')",
    "jour": "day(full_date)",
    "jour_semaine": "dayofweek(full_date)",
    "nom_jour": "date_format(full_date, 'EEEE')",
    "semaine_annee": "weekofyear(full_date)",
    "est_weekend": "int(weekday(full_date) >= 5)",
}


def with_day_attributes(df: DataFrame) -> DataFrame:
    """Derive the date dimension's columns from ``full_date`` to avoid a join."""
    return df.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in DAY_ATTRIBUTES.items()]
    )


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension: one row per day from ``start_date`` to ``end_date`` inclusive."""
    days_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return with_day_attributes(
        days_df.selectExpr(f"date_add(DATE '{start_date}', int(id)) AS full_date")
    )
