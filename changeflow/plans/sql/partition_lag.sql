, log AS (SELECT DISTINCT batch_id, topic, kafka_partition, end_offset FROM batch_offsets),
planned AS (SELECT batch_id, min(planned_at) AS planned_at FROM batch_offsets GROUP BY batch_id)
SELECT l.batch_id, l.topic, l.kafka_partition, l.end_offset,
       (SELECT count(*) FROM texts t WHERE t.kafka_topic = l.topic AND t.kafka_partition = l.kafka_partition
          AND t.kafka_offset >= l.end_offset AND epoch_us(t.kafka_timestamp) <= epoch_us(p.planned_at))::BIGINT AS lag_records
FROM log l JOIN planned p USING (batch_id)
