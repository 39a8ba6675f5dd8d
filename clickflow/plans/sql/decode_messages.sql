SELECT user_id, product_id, category, event_type, price, ts_text AS "timestamp",
       store_id, store_type, city, province
FROM fields
