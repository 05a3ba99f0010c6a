, starts AS (
  SELECT article_title, make_timestamp((epoch_us(kafka_timestamp) // 60000000 - k) * 60000000) AS window_start
  FROM silver, range(0, 10) t(k) WHERE article_title IS NOT NULL
), counts AS (
  SELECT window_start, article_title, count(*)::BIGINT AS edits FROM starts GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, rank::INTEGER AS rank, article_title, edits FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY edits DESC, article_title) AS rank FROM counts)
WHERE rank <= 3
