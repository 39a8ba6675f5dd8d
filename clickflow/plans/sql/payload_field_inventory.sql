-- reads shop_messages, kiosk_messages
WITH named AS (
    SELECT DISTINCT r.topic, r.kafka_partition, r.kafka_offset, r.copy, r.broker_ts, e.key AS field,
           CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                       WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM (SELECT *, row_number() OVER () AS copy FROM obj WHERE j IS NOT NULL) r, json_each(r.j) e
)
SELECT topic, field, json_type, count(*) AS records, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       CASE WHEN field = 'price' THEN json_type = 'number'
            WHEN field IN ('user_id', 'product_id', 'category', 'event_type', 'timestamp', 'store_id', 'store_type',
                           'city', 'province') THEN json_type <> 'null'
            ELSE false END AS kept
FROM named GROUP BY topic, field, json_type
