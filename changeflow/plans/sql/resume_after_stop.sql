, log AS (SELECT DISTINCT batch_id, topic, kafka_partition, start_offset, end_offset FROM batch_offsets),
latest AS (SELECT max(batch_id) AS b FROM log),
done AS (SELECT count(*) > 0 AS d FROM batch_commits WHERE batch_id = (SELECT b FROM latest))
SELECT topic, kafka_partition,
       CASE WHEN (SELECT d FROM done) THEN (SELECT b FROM latest) + 1 ELSE (SELECT b FROM latest) END::BIGINT AS batch_id,
       CASE WHEN (SELECT d FROM done) THEN end_offset ELSE start_offset END AS start_offset,
       CASE WHEN (SELECT d FROM done) THEN NULL ELSE end_offset END::BIGINT AS end_offset,
       NOT (SELECT d FROM done) AS replay
FROM log WHERE batch_id = (SELECT b FROM latest)
