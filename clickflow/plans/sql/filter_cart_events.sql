SELECT user_id, product_id, category, event_type, price, "timestamp",
       store_id, store_type, city, province
FROM valid
WHERE event_type = 'add_to_cart'
