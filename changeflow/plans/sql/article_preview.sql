SELECT row_number() OVER (ORDER BY batch_id, total_edits DESC, article_title ASC NULLS LAST)::INTEGER AS position,
       batch_id, article_title, total_edits
FROM (SELECT batch_id, article_title, count(*)::BIGINT AS total_edits FROM batched GROUP BY ALL)
ORDER BY position LIMIT 30
