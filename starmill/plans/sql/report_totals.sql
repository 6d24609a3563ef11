-- uses: reconciliation, revenue_by_month, top_categories, revenue_by_state, delivery_by_state
-- uses: score_by_lateness, revenue_by_payment, top_sellers, monthly_trend
WITH totals(report, n_rows, ca) AS (
    SELECT 'q60_reconciliation', count(*), sum(ca_total) FROM reconciliation
    UNION ALL SELECT 'q61_revenue_by_month', count(*), sum(ca) FROM revenue_by_month
    UNION ALL SELECT 'q62_top_categories', count(*), sum(ca) FROM top_categories
    UNION ALL SELECT 'q63_revenue_by_state', count(*), sum(ca) FROM revenue_by_state
    UNION ALL SELECT 'q64_delivery_by_state', count(*), NULL FROM delivery_by_state
    UNION ALL SELECT 'q65_late_vs_review', count(*), NULL FROM score_by_lateness
    UNION ALL SELECT 'q66_revenue_by_payment', count(*), sum(ca) FROM revenue_by_payment
    UNION ALL SELECT 'q67_top_sellers', count(*), sum(ca) FROM top_sellers
    UNION ALL SELECT 'q68_monthly_trend', count(*), sum(ca) FROM monthly_trend
)
SELECT report, n_rows, ca::DECIMAL(18, 2) AS ca FROM totals
