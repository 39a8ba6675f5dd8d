-- reads shop_messages, kiosk_messages
WITH bought AS (
    SELECT *, ("timestamp" AT TIME ZONE 'UTC')::DATE AS fecha FROM valid WHERE event_type = 'purchase'
)
SELECT CASE GROUPING(province, city, store_id)
            WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'province' ELSE 'date' END AS level,
       fecha, province, city, store_id,
       sum(price) AS total_sales, count(*) AS total_orders, count(DISTINCT user_id) AS buyers
FROM bought
GROUP BY GROUPING SETS ((fecha, province, city, store_id), (fecha, province, city), (fecha, province), (fecha))
