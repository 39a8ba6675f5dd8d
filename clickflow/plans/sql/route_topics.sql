SELECT user_id, product_id, category, event_type, price, "timestamp",
       store_id, store_type, city, province,
       CASE event_type WHEN 'page_view' THEN 'page_views' WHEN 'add_to_cart' THEN 'cart_events'
            ELSE 'orders' END AS target_topic
FROM valid
