SELECT topic, kafka_partition, kafka_offset, event_type,
       CASE event_type WHEN 'page_view' THEN 'page_views' WHEN 'add_to_cart' THEN 'cart_events'
            ELSE 'orders' END AS expected_topic
FROM valid
WHERE topic <> CASE event_type WHEN 'page_view' THEN 'page_views' WHEN 'add_to_cart' THEN 'cart_events'
                   ELSE 'orders' END
