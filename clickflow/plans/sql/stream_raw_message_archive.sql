SELECT topic, kafka_partition, kafka_offset, broker_ts, payload, (broker_ts AT TIME ZONE 'UTC')::DATE AS fecha
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, payload FROM raw)
