-- reads kiosk_messages
WITH sides AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, broker_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS block
    FROM valid WHERE event_type IN ('add_to_cart', 'purchase') AND product_id IS NOT NULL
),
marks AS (
    SELECT b.block,
        max(s."timestamp") FILTER (s.event_type = 'add_to_cart') AS cart_latest,
        max(s."timestamp") FILTER (s.event_type = 'purchase') AS purchase_latest,
        CASE WHEN cart_latest IS NOT NULL AND purchase_latest IS NOT NULL
             THEN epoch_ms(least(cart_latest, purchase_latest)) - 30 * 60000 END AS watermark
    FROM (SELECT DISTINCT block FROM sides) b LEFT JOIN sides s ON s.block < b.block
    GROUP BY b.block
),
marked AS (
    SELECT s.*, coalesce(epoch_us(s."timestamp") <= watermark * 1000, false) AS late FROM sides s JOIN marks USING (block)
)
SELECT c.user_id, c.product_id, c."timestamp" AS cart_ts, p."timestamp" AS purchase_ts,
       CASE WHEN c.late OR p.late THEN 'dropped' ELSE 'emitted' END AS status
FROM marked c
JOIN marked p
  ON c.user_id = p.user_id AND c.product_id = p.product_id
 AND p."timestamp" >= c."timestamp" AND p."timestamp" <= c."timestamp" + INTERVAL 20 MINUTE
WHERE c.event_type = 'add_to_cart' AND p.event_type = 'purchase'
