SELECT server_name, rank::INTEGER AS rank, article_title, edits FROM (
  SELECT server_name, article_title, edits,
         row_number() OVER (PARTITION BY server_name ORDER BY edits DESC, article_title ASC NULLS LAST) AS rank
  FROM (SELECT server_name, article_title, count(*)::BIGINT AS edits FROM silver
        WHERE server_name IS NOT NULL GROUP BY ALL)
) WHERE rank <= 5
