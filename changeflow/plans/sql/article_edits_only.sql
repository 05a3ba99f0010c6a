SELECT article_title, count(*)::BIGINT AS total_edits FROM silver
WHERE change_type = 'edit' AND namespace_id = 0 GROUP BY ALL
