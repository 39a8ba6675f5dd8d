-- reads shop_messages, kiosk_messages
WITH bought AS (
    SELECT c.user_id, c.product_id, c."timestamp" AS at, p."timestamp" <= c."timestamp" + INTERVAL 20 MINUTE AS sold
    FROM (SELECT * FROM valid WHERE event_type = 'add_to_cart') c
    ASOF LEFT JOIN (SELECT * FROM valid WHERE event_type = 'purchase') p
      ON c.user_id = p.user_id AND c.product_id = p.product_id AND c."timestamp" <= p."timestamp"
),
seen AS (
    SELECT v.product_id, c.at <= v."timestamp" + INTERVAL 20 MINUTE AS carted, s.at <= v."timestamp" + INTERVAL 20 MINUTE AS sold
    FROM (SELECT * FROM valid WHERE event_type = 'page_view') v
    ASOF LEFT JOIN bought c ON v.user_id = c.user_id AND v.product_id = c.product_id AND v."timestamp" <= c.at
    ASOF LEFT JOIN (SELECT * FROM bought WHERE sold) s
      ON v.user_id = s.user_id AND v.product_id = s.product_id AND v."timestamp" <= s.at
)
SELECT product_id, count(*) AS views, count(*) FILTER (carted) AS carted, count(*) FILTER (sold) AS purchased
FROM seen GROUP BY product_id
