WITH cells AS (
    SELECT 'stg_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_sellers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sellers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_category_translation' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_category_translation)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_order_payments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_order_reviews' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_reviews)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, CASE
        WHEN NOT is_text OR column_name LIKE '%comment%' THEN NULL
        WHEN suffix(column_name, '_id') THEN 50
        WHEN column_name SIMILAR TO '.*(city|category).*' THEN 100
        WHEN suffix(column_name, '_state') THEN 5
        WHEN column_name SIMILAR TO 'product.*|.*prefix' THEN 10
        ELSE 30 END AS width
    FROM information_schema.columns
    WHERE prefix(table_name, 'stg_') AND table_name <> 'stg_geolocation'
)
SELECT table_name, column_name, count(cells.column_name) AS n_rows,
       n_rows - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       CASE WHEN is_text THEN count(value) FILTER (@blank(value)) END AS n_blank,
       CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length,
       CASE WHEN width IS NOT NULL THEN count(*) FILTER (length(value) > width) END AS n_too_long
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text, width
