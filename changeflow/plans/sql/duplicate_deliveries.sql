, firsts AS (
  SELECT kafka_topic, kafka_partition, kafka_offset,
         min(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition, key, value) AS first_offset
  FROM texts WHERE value IS NOT NULL
)
SELECT kafka_topic, kafka_partition, kafka_offset, first_offset FROM firsts WHERE kafka_offset > first_offset
