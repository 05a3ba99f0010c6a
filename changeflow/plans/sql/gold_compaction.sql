, bounds AS (SELECT (min(batch_id) + max(batch_id)) // 2 AS cutoff FROM batch_offsets),
partials AS (SELECT batch_id, article_title, count(*)::BIGINT AS total_edits FROM batched GROUP BY ALL)
SELECT (SELECT cutoff FROM bounds)::BIGINT AS batch_id, article_title, sum(total_edits)::BIGINT AS total_edits
FROM partials WHERE batch_id <= (SELECT cutoff FROM bounds) GROUP BY article_title
UNION ALL
SELECT batch_id, article_title, total_edits FROM partials WHERE batch_id > (SELECT cutoff FROM bounds)
