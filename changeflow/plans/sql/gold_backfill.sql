, bounds AS (SELECT min(batch_id) AS lo, max(batch_id) - min(batch_id) AS span FROM batch_offsets)
SELECT batch_id, article_title, count(*)::BIGINT AS total_edits FROM batched
WHERE batch_id BETWEEN (SELECT lo + span // 3 FROM bounds) AND (SELECT lo + (2 * span) // 3 FROM bounds)
GROUP BY ALL
