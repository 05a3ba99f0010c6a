, keys AS (SELECT kafka_topic, kafka_partition, kafka_offset, unnest(json_keys(raw)) AS field_name
           FROM kinds WHERE value_kind = 'object'),
distinct_keys AS (SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, field_name FROM keys)
SELECT field_name, count(*)::BIGINT AS records,
       count(*) / (SELECT count(*) FROM kinds WHERE value_kind = 'object') AS share
FROM distinct_keys
WHERE field_name NOT IN ('id', 'type', 'namespace', 'title', 'comment', 'timestamp', 'user', 'bot', 'minor',
                         'patrolled', 'length', 'revision', 'server_name', 'ingestion_timestamp')
GROUP BY field_name
