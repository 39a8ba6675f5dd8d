WITH logs AS (
    SELECT 'sales_per_minute' AS sink, batch_id FROM sales_minute_log
    UNION ALL SELECT 'orders_avg_ticket', batch_id FROM ticket_log
    UNION ALL SELECT 'views_by_category', batch_id FROM category_view_log
    UNION ALL SELECT 'top_products', batch_id FROM top_views_snap
)
SELECT sink, batch_id, count(*) AS rows
FROM logs
WHERE NOT EXISTS (SELECT 1 FROM sink_commits c WHERE c.sink = logs.sink AND c.batch_id = logs.batch_id)
GROUP BY sink, batch_id
