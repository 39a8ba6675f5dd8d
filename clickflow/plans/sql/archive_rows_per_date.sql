SELECT CASE event_type WHEN 'purchase' THEN 'orders' WHEN 'page_view' THEN 'views' ELSE 'cart' END AS archive,
       CAST(timezone('UTC', "timestamp") AS DATE) AS fecha,
       count(*) AS rows
FROM valid
WHERE event_type IN ('purchase', 'page_view', 'add_to_cart')
GROUP BY 1, 2
