WITH finished AS (
    SELECT DISTINCT batch_id FROM sink_commits WHERE sink = 'top_products'
),
kept AS (
    (SELECT batch_id FROM finished ORDER BY batch_id DESC LIMIT 3)
    UNION
    SELECT DISTINCT batch_id FROM top_views_snap
    WHERE batch_id NOT IN (SELECT batch_id FROM finished)
      AND ((SELECT max(batch_id) FROM finished) IS NULL OR batch_id > (SELECT max(batch_id) FROM finished))
)
SELECT batch_id, product_id, views_count
FROM top_views_snap
WHERE batch_id IN (SELECT batch_id FROM kept)
