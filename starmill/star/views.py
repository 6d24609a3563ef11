"""Expose published tables as SQL views in which purchase date filters prune month partitions.

Sales are partitioned by month, and Spark cannot infer the partition from a date. The sales views
are therefore semi-joined to the date dimension, whose roughly 1,000 days cover every sale. A date
filter propagates to the dimension, and dynamic partition pruning scans only the matching months.
"""

from __future__ import annotations

from starmill.schemas import DIM_DATE, FACT_SALES, SALES_EXPORT
from starmill.sources.store import Snapshot
from starmill.star.fact import PURCHASE_MONTH

# Each table's purchase date and partition columns, as expressions over the date dimension.
_DATE_PARTITIONED_TABLES = {
    FACT_SALES.name: ("date_key", f"int({PURCHASE_MONTH}) AS annee_mois"),
    SALES_EXPORT: ("full_date", "annee", "mois"),
}


def create_views(snapshot: Snapshot) -> None:
    """Register each table as a temporary view of the same name, including partition columns."""
    for name in snapshot.tables:
        df = snapshot.read(name, with_levels=True)
        if name in _DATE_PARTITIONED_TABLES and DIM_DATE.name in snapshot.tables:
            dates = snapshot.read(DIM_DATE).selectExpr(*_DATE_PARTITIONED_TABLES[name])
            df = df.join(dates, dates.columns, "semi").select(*df.columns)
        df.createOrReplaceTempView(name)
