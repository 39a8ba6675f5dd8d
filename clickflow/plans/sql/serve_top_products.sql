WITH committed AS (
    SELECT DISTINCT batch_id, product_id, views_count
    FROM top_views_snap
    WHERE batch_id IN (SELECT batch_id FROM sink_commits WHERE sink = 'top_products')
)
SELECT CAST(row_number() OVER (ORDER BY views_count DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, views_count
FROM committed
WHERE batch_id = (SELECT max(batch_id) FROM committed)
