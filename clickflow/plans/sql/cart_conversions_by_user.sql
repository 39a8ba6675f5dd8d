SELECT c.user_id, c.product_id AS cart_product_id, p.product_id AS purchase_product_id,
       c."timestamp" AS cart_ts, p."timestamp" AS purchase_ts
FROM valid c
JOIN valid p
  ON c.user_id = p.user_id
 AND p."timestamp" >= c."timestamp" AND p."timestamp" <= c."timestamp" + INTERVAL 20 MINUTE
WHERE c.event_type = 'add_to_cart' AND p.event_type = 'purchase'
