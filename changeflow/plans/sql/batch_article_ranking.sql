SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY edits DESC, article_title ASC NULLS LAST)::INTEGER AS rank,
       article_title, edits
FROM (SELECT batch_id, article_title, count(*)::BIGINT AS edits FROM batched GROUP BY ALL)
