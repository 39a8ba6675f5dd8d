SELECT user_id, avg(price) AS avg_ticket
FROM valid
WHERE event_type = 'purchase'
GROUP BY user_id
