-- reads kiosk_messages
SELECT user_id, product_id, "timestamp" AS cart_ts, price
FROM valid c
WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
  AND (SELECT max(broker_ts) FROM raw) > "timestamp" + INTERVAL 20 MINUTE
  AND NOT EXISTS (
      SELECT 1 FROM valid p
      WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
        AND p."timestamp" BETWEEN c."timestamp" AND c."timestamp" + INTERVAL 20 MINUTE)
