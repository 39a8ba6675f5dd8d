WITH minutes AS (
    SELECT product_id, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, count(*) AS n, sum(price) AS revenue
    FROM valid WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT product_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       n AS peak_orders, revenue AS peak_revenue, total AS total_orders
FROM (SELECT *, sum(n) OVER (PARTITION BY product_id)::BIGINT AS total,
             row_number() OVER (PARTITION BY product_id ORDER BY n DESC, window_start) AS place FROM minutes)
WHERE place = 1
