SELECT CASE event_type WHEN 'purchase' THEN 'orders' WHEN 'page_view' THEN 'views' ELSE 'cart' END AS archive,
       user_id, product_id, category, event_type, price, "timestamp",
       store_id, store_type, city, province,
       CAST(timezone('UTC', "timestamp") AS DATE) AS fecha
FROM valid
WHERE event_type IN ('purchase', 'page_view', 'add_to_cart')
  AND CAST(timezone('UTC', "timestamp") AS DATE) 
      BETWEEN (SELECT CAST(timezone('UTC', max(broker_ts)) AS DATE) - 2 FROM shop_messages)
          AND (SELECT CAST(timezone('UTC', max(broker_ts)) AS DATE) FROM shop_messages)
