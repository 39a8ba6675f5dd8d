SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS fecha,
       sum(price) AS total_sales,
       count(*) AS total_orders
FROM valid
WHERE event_type = 'purchase'
GROUP BY 1
