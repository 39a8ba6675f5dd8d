-- reads shop_messages, kiosk_messages
WITH seen AS (
    SELECT DISTINCT user_id, product_id FROM valid WHERE event_type = 'page_view' AND product_id IS NOT NULL
),
shared AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS common_viewers
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY common_viewers DESC, related_product_id)::INT AS rank,
       related_product_id, common_viewers
FROM shared QUALIFY rank <= 5
