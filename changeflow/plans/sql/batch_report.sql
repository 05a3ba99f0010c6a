, flags AS (
  SELECT k.kafka_topic, k.kafka_partition, k.kafka_offset,
         k.value_kind NOT IN ('empty', 'null') AND e.bot IS NOT TRUE AS is_silver, coalesce(e.bot, false) AS is_bot
  FROM kinds k LEFT JOIN events e USING (kafka_topic, kafka_partition, kafka_offset)
), per_batch AS (
  SELECT r.batch_id, count(*) AS records, count_if(is_silver) AS silver_rows, count_if(is_bot) AS bot_rows
  FROM flags f JOIN ranges r ON f.kafka_topic = r.topic AND f.kafka_partition = r.kafka_partition
   AND f.kafka_offset >= r.start_offset AND f.kafka_offset < r.end_offset
  GROUP BY r.batch_id
)
SELECT b.batch_id, coalesce(records, 0)::BIGINT AS records, coalesce(silver_rows, 0)::BIGINT AS silver_rows,
       coalesce(bot_rows, 0)::BIGINT AS bot_rows, coalesce(records, 0) = 0 AS empty,
       b.batch_id IN (SELECT batch_id FROM batch_commits) AS committed
FROM (SELECT DISTINCT batch_id FROM batch_offsets) b LEFT JOIN per_batch USING (batch_id)
