, times AS (
  SELECT editor_name, event_timestamp, lag(event_timestamp) OVER (PARTITION BY editor_name ORDER BY event_timestamp) AS prev
  FROM (SELECT DISTINCT editor_name, event_timestamp FROM silver WHERE editor_name IS NOT NULL AND event_timestamp IS NOT NULL)
), numbered AS (
  SELECT editor_name, event_timestamp,
         sum(CASE WHEN prev IS NULL OR event_timestamp - prev >= 1800 THEN 1 ELSE 0 END)
           OVER (PARTITION BY editor_name ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS session_no
  FROM times
), rows AS (
  SELECT s.editor_name, s.server_name, n.session_no, n.event_timestamp FROM silver s
  JOIN numbered n ON s.editor_name = n.editor_name AND s.event_timestamp = n.event_timestamp
)
SELECT editor_name, make_timestamp(min(event_timestamp) * 1000000) AS session_start,
       make_timestamp((max(event_timestamp) + 1800) * 1000000) AS session_end,
       count(*)::BIGINT AS edits, count(DISTINCT server_name)::BIGINT AS hosts
FROM rows GROUP BY editor_name, session_no
