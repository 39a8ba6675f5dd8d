SELECT category, count(*) AS views_count
FROM valid
WHERE event_type = 'page_view'
GROUP BY category
