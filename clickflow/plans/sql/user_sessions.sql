-- reads shop_messages, kiosk_messages
WITH marked AS (
    SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp")
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM valid
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit FROM marked
)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'page_view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products,
       sum(price) FILTER (event_type = 'purchase') AS revenue
FROM numbered GROUP BY user_id, visit
