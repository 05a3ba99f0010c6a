, counts AS (
  SELECT r.batch_id, count(*) AS records FROM texts t JOIN ranges r
    ON t.kafka_topic = r.topic AND t.kafka_partition = r.kafka_partition
   AND t.kafka_offset >= r.start_offset AND t.kafka_offset < r.end_offset GROUP BY r.batch_id
), planned AS (SELECT batch_id, min(planned_at) AS planned_at FROM batch_offsets GROUP BY batch_id)
SELECT p.batch_id, make_timestamp(epoch_us(p.planned_at)) AS planned_at,
       make_timestamp(epoch_us(c.committed_at)) AS committed_at,
       ((epoch_us(c.committed_at) - epoch_us(p.planned_at)) // 1000)::BIGINT AS commit_delay_ms,
       coalesce(n.records, 0)::BIGINT AS records,
       CASE WHEN (epoch_us(c.committed_at) - epoch_us(p.planned_at)) // 1000 <> 0
            THEN coalesce(n.records, 0) * 1000.0 / ((epoch_us(c.committed_at) - epoch_us(p.planned_at)) // 1000) END
            AS records_per_second
FROM planned p LEFT JOIN batch_commits c USING (batch_id) LEFT JOIN counts n USING (batch_id)
