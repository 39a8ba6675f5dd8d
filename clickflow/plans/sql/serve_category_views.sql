WITH committed AS (
    SELECT DISTINCT l.*
    FROM category_view_log l
    WHERE l.batch_id IN (SELECT batch_id FROM sink_commits WHERE sink = 'views_by_category')
)
SELECT category, views_count
FROM committed
QUALIFY row_number() OVER (PARTITION BY category ORDER BY batch_id DESC) = 1
