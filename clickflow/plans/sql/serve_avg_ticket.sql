WITH committed AS (
    SELECT DISTINCT l.*
    FROM ticket_log l
    WHERE l.batch_id IN (SELECT batch_id FROM sink_commits WHERE sink = 'orders_avg_ticket')
)
SELECT user_id, avg_ticket
FROM committed
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC) = 1
