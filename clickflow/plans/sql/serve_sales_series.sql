WITH committed AS (
    SELECT DISTINCT l.*
    FROM sales_minute_log l
    WHERE l.batch_id IN (SELECT batch_id FROM sink_commits WHERE sink = 'sales_per_minute')
)
SELECT window_start, window_end, total_sales, total_orders
FROM committed
QUALIFY row_number() OVER (PARTITION BY window_start, window_end ORDER BY batch_id DESC) = 1
