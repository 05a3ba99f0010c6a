SELECT article_title, count(*)::BIGINT AS total_edits FROM silver GROUP BY ALL
