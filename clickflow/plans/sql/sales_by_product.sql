SELECT product_id,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       count(*) AS orders_count,
       sum(price) AS product_revenue
FROM valid
WHERE event_type = 'purchase'
GROUP BY 1, 2, 3
