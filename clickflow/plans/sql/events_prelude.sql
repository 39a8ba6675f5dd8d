-- Decoded and validated shop events over the view shop_messages (DuckDB dialect).
-- decoded: ten fields per record, all null for a malformed payload;
-- valid: records with a user, an event type and an accepted event time.
WITH raw AS (
    SELECT topic, kafka_partition, kafka_offset, broker_ts, payload,
           try(decode(payload)) AS txt
    FROM shop_messages
),
obj AS (
    SELECT *,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                THEN txt::JSON END AS j
    FROM raw
),
fields AS (
    SELECT topic, kafka_partition, kafka_offset, broker_ts, payload, txt, j,
        CASE json_type(j, '$.user_id') WHEN 'VARCHAR' THEN j->>'$.user_id' WHEN 'NULL' THEN NULL
             ELSE json_extract(j, '$.user_id')::VARCHAR END AS user_id,
        CASE json_type(j, '$.product_id') WHEN 'VARCHAR' THEN j->>'$.product_id' WHEN 'NULL' THEN NULL
             ELSE json_extract(j, '$.product_id')::VARCHAR END AS product_id,
        CASE json_type(j, '$.category') WHEN 'VARCHAR' THEN j->>'$.category' WHEN 'NULL' THEN NULL
             ELSE json_extract(j, '$.category')::VARCHAR END AS category,
        CASE json_type(j, '$.event_type') WHEN 'VARCHAR' THEN j->>'$.event_type' WHEN 'NULL' THEN NULL
             ELSE json_extract(j, '$.event_type')::VARCHAR END AS event_type,
        CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
             THEN json_extract(j, '$.price')::DOUBLE END AS price,
        CASE json_type(j, '$.timestamp') WHEN 'VARCHAR' THEN j->>'$.timestamp' WHEN 'NULL' THEN NULL
             ELSE json_extract(j, '$.timestamp')::VARCHAR END AS ts_text,
        CASE json_type(j, '$.store_id') WHEN 'VARCHAR' THEN j->>'$.store_id' WHEN 'NULL' THEN NULL
             ELSE json_extract(j, '$.store_id')::VARCHAR END AS store_id,
        CASE json_type(j, '$.store_type') WHEN 'VARCHAR' THEN j->>'$.store_type' WHEN 'NULL' THEN NULL
             ELSE json_extract(j, '$.store_type')::VARCHAR END AS store_type,
        CASE json_type(j, '$.city') WHEN 'VARCHAR' THEN j->>'$.city' WHEN 'NULL' THEN NULL
             ELSE json_extract(j, '$.city')::VARCHAR END AS city,
        CASE json_type(j, '$.province') WHEN 'VARCHAR' THEN j->>'$.province' WHEN 'NULL' THEN NULL
             ELSE json_extract(j, '$.province')::VARCHAR END AS province
    FROM obj
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts_text, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|[+-]\d{2}:\d{2})?')
        THEN try_strptime(
            regexp_extract(ts_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
            coalesce(nullif(regexp_extract(ts_text, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1), ''), '00:00') || ':' ||
            coalesce(nullif(regexp_extract(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:(\d{2})', 1), ''), '00') || '.' ||
            rpad(regexp_extract(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.(\d{1,6})', 1), 6, '0') ||
            coalesce(nullif(replace(regexp_extract(ts_text, '(Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00'), ''), '+00:00'),
            '%Y-%m-%d %H:%M:%S.%f%z')
        END AS event_ts
    FROM fields
),
parsed AS (
    SELECT topic, kafka_partition, kafka_offset, broker_ts, payload, txt, j,
           user_id, product_id, category, event_type, price, event_ts AS "timestamp",
           store_id, store_type, city, province
    FROM timed
),
valid AS (
    SELECT * FROM parsed
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL
)
