SELECT CASE event_type WHEN 'page_view' THEN 'page_views' WHEN 'add_to_cart' THEN 'cart_events'
            ELSE 'orders' END AS topic,
       count(*) AS events
FROM valid
GROUP BY 1
