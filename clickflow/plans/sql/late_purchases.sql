WITH bought AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, broker_ts) AS micro_batch,
           time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end
    FROM valid WHERE event_type = 'purchase'
),
known AS (
    SELECT *, max("timestamp") OVER (ORDER BY micro_batch RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest
    FROM bought
)
SELECT topic, kafka_partition, kafka_offset, broker_ts, user_id, price, "timestamp", micro_batch,
       (epoch_us(latest) - epoch_us(window_end)) / 1e6 AS behind_seconds
FROM known WHERE window_end <= latest - INTERVAL 2 MINUTE
