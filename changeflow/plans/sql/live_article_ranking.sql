SELECT row_number() OVER (ORDER BY total_edits DESC, article_title ASC NULLS LAST)::INTEGER AS rank, article_title, total_edits
FROM (SELECT article_title, count(*)::BIGINT AS total_edits FROM silver GROUP BY ALL)
ORDER BY rank LIMIT 10
