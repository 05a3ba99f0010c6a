SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS kafka_key, raw AS raw_json, kafka_topic,
       kafka_partition, kafka_offset, kafka_timestamp
FROM texts
