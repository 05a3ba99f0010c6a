SELECT batch_id, article_title, count(*)::BIGINT AS total_edits FROM batched GROUP BY ALL
