SELECT CAST(row_number() OVER (ORDER BY views_count DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, views_count
FROM (SELECT product_id, count(*) AS views_count
      FROM valid WHERE event_type = 'page_view' GROUP BY product_id)
QUALIFY rank <= 5
