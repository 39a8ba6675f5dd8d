SELECT window_start, window_end, total_sales, total_orders
FROM sales_minute_log
