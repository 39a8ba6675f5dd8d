-- reads kiosk_messages
WITH bought AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, broker_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS block,
           time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start
    FROM valid WHERE event_type = 'purchase'
),
marks AS (
    SELECT b.block, max(s."timestamp") AS latest
    FROM (SELECT DISTINCT block FROM bought) b LEFT JOIN bought s ON s.block < b.block
    GROUP BY b.block
),
marked AS (
    SELECT b.*, coalesce(window_start + INTERVAL 1 MINUTE <= latest - INTERVAL 2 MINUTE, false) AS late
    FROM bought b JOIN marks USING (block)
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       sum(price) FILTER (NOT late) AS old_sales, nullif(count(*) FILTER (NOT late), 0) AS old_orders,
       sum(price) AS total_sales, count(*) AS total_orders
FROM marked GROUP BY window_start HAVING bool_or(late)
