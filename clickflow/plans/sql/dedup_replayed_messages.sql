SELECT topic, kafka_partition, kafka_offset, any_value(broker_ts) AS broker_ts, any_value(payload) AS payload
FROM shop_messages
GROUP BY topic, kafka_partition, kafka_offset
