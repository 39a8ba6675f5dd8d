WITH copies AS (
    SELECT 'sales_per_minute' AS sink, batch_id, count(*) - 1 AS extra
    FROM sales_minute_log GROUP BY batch_id, window_start, window_end, total_sales, total_orders
    UNION ALL
    SELECT 'orders_avg_ticket', batch_id, count(*) - 1
    FROM ticket_log GROUP BY batch_id, user_id, avg_ticket
    UNION ALL
    SELECT 'views_by_category', batch_id, count(*) - 1
    FROM category_view_log GROUP BY batch_id, category, views_count
    UNION ALL
    SELECT 'top_products', batch_id, count(*) - 1
    FROM top_views_snap GROUP BY batch_id, product_id, views_count
)
SELECT sink, batch_id, sum(extra)::BIGINT AS repeated_rows
FROM copies
WHERE extra > 0
GROUP BY sink, batch_id
