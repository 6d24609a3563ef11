"""Dashboard tables, computed from one star schema snapshot and reconciled against it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starmill.operators.reconcile import reconcile
from starmill.reports import standard
from starmill.reports.measures import compute_control_totals
from starmill.schemas import FACT_SALES, SALES_EXPORT, TOTAL, Table
from starmill.session import run_concurrently, create_local_dataframe, union_by_name
from starmill.sources.store import LoadTransaction, Snapshot
from starmill.star.sales import StoredSales, payment_mode

REPORT_TOTALS = Table("report_totals", dict(report="string", n_rows="bigint", ca=TOTAL))
EXPORT_COLUMNS = (
    "order_id",
    "order_item_id",
    "full_date",
    "annee",
    "mois",
    "est_weekend",
    "customer_id",
    "customer_unique_id",
    "ville_client",
    "etat_client",
    "seller_id",
    "ville_vendeur",
    "etat_vendeur",
    "product_id",
    "categorie_en",
    "poids_g",
    "statut",
    "est_livree",
    "type_paiement",
    "prix_unitaire",
    "frais_port",
    "montant_total",
    "delai_livraison",
    "retard_livraison",
    "note_avis",
)

# Reports that cover every fact row, so their revenue must equal the fact table total.
_FULL_REVENUE_REPORTS = (
    standard.revenue_by_month,
    standard.revenue_by_state,
    standard.revenue_by_payment,
    standard.monthly_trend,
)


def publish_reports(load: LoadTransaction, star: Snapshot) -> None:
    """Overwrite the nine standard reports, and fail unless their totals match the fact table."""
    sales = StoredSales(star)
    reports = standard.STANDARD_REPORTS
    report_names = {report: name for name, report in reports.items()}

    def write_report(report: Callable[[StoredSales], DataFrame]) -> None:
        load.replace_all({report_names[report]: report(sales)})
        if report is standard.revenue_by_month:
            trend_df = standard.compute_trend_from_monthly_revenue(
                load.read(report_names[report])
            )
            load.replace_all({report_names[standard.monthly_trend]: trend_df})

    run_concurrently(
        load.spark,
        [
            partial(write_report, r)
            for r in report_names
            if r is not standard.monthly_trend
        ],
    )
    totals = union_by_name(
        _compute_report_totals(name, load.read(name)) for name in reports
    ).collect()
    revenue_by_report = {reports[name]: revenue for name, _, revenue in totals}
    for report in _FULL_REVENUE_REPORTS:
        expected = revenue_by_report[standard.reconciliation]
        reconcile(
            f"revenue in {report_names[report]}", expected, revenue_by_report[report]
        )
    load.replace(
        REPORT_TOTALS, create_local_dataframe(load.spark, totals, REPORT_TOTALS.schema)
    )


def _compute_report_totals(name: str, report_df: DataFrame) -> DataFrame:
    revenue_expr = next(
        (column for column in ("ca", "ca_total") if column in report_df.columns), "NULL"
    )
    return report_df.selectExpr(
        f"'{name}' AS report",
        "count(*) AS n_rows",
        f"CAST(sum({revenue_expr}) AS {TOTAL}) AS ca",
    )


def export_sales(load: LoadTransaction, star: Snapshot) -> None:
    """Overwrite the denormalized sales table and reconcile it against the fact table.

    The export is partitioned by year and month.
    """
    export_df = (
        StoredSales(star)
        .lines_by_month(*EXPORT_COLUMNS)
        .withColumn("type_paiement", payment_mode())
        .withColumnRenamed("type_paiement", "mode_paiement")
    )
    table = Table.like(
        SALES_EXPORT, export_df, folders=dict(annee="annee", mois="mois")
    )
    load.replace(table, export_df, rebalance=False)
    fact_and_export = star.read(FACT_SALES), load.read(SALES_EXPORT)
    control_total_tasks = [compute_control_totals(df).first for df in fact_and_export]
    reconcile(
        "exported rows and revenue", *run_concurrently(load.spark, control_total_tasks)
    )
