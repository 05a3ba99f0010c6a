SELECT kafka_topic AS topic, kafka_partition AS partition, count(*)::BIGINT AS records,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       (max(kafka_offset) - min(kafka_offset) + 1 - count(*))::BIGINT AS offset_gaps,
       min(kafka_timestamp) AS first_timestamp, max(kafka_timestamp) AS last_timestamp,
       count_if(value IS NULL)::BIGINT AS tombstones, count_if(key IS NULL)::BIGINT AS keyless
FROM texts GROUP BY ALL
