SELECT c.product_id, count(*) AS conversions
FROM valid c
JOIN valid p
  ON c.user_id = p.user_id AND c.product_id = p.product_id
 AND p."timestamp" >= c."timestamp" AND p."timestamp" <= c."timestamp" + INTERVAL 20 MINUTE
WHERE c.event_type = 'add_to_cart' AND p.event_type = 'purchase'
GROUP BY c.product_id
