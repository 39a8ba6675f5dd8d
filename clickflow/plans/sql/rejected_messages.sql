SELECT topic, kafka_partition, kafka_offset, broker_ts,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN event_type IS NULL THEN 'no_type'
            ELSE 'no_time' END AS reason
FROM parsed
WHERE user_id IS NULL OR event_type IS NULL OR "timestamp" IS NULL
