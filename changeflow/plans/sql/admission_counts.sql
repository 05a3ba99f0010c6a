-- prelude: _feed
, last_sent AS (
  SELECT capture_file, title FROM (
    SELECT capture_file, title, row_number() OVER (PARTITION BY capture_file ORDER BY received_at DESC, frame_id DESC) AS n
    FROM outcomes WHERE outcome = 'sent') WHERE n = 1
)
SELECT o.capture_file, count(*)::BIGINT AS blocks, count_if(outcome = 'skipped')::BIGINT AS skipped,
       count_if(outcome = 'rejected')::BIGINT AS errors, count_if(outcome = 'sent')::BIGINT AS sent,
       any_value(l.title) AS last_title
FROM outcomes o LEFT JOIN last_sent l USING (capture_file) GROUP BY o.capture_file
