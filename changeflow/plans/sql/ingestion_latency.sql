SELECT kafka_topic, kafka_partition, kafka_offset,
       epoch_us(coalesce(try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f%z'),
                         try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S%z'))) - event_timestamp * 1000000 AS latency_us
FROM silver
