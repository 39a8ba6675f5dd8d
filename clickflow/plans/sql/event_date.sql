SELECT user_id, product_id, category, event_type, price, "timestamp",
       store_id, store_type, city, province,
       CAST(timezone('UTC', "timestamp") AS DATE) AS fecha
FROM valid
