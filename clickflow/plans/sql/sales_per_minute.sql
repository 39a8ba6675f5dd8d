SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       sum(price) AS total_sales,
       count(*) AS total_orders
FROM valid
WHERE event_type = 'purchase'
GROUP BY 1, 2
