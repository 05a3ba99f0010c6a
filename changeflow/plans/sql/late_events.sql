SELECT kafka_topic, kafka_partition, kafka_offset, server_name, article_title, event_timestamp, kafka_timestamp,
       epoch_us(kafka_timestamp) - event_timestamp * 1000000 AS lateness_us
FROM silver WHERE event_timestamp IS NOT NULL AND epoch_us(kafka_timestamp) - event_timestamp * 1000000 > 600000000
