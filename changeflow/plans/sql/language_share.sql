SELECT rank, wiki_language, total_edits, 100.0 * total_edits / sum(total_edits) OVER () AS share FROM (
  SELECT row_number() OVER (ORDER BY total_edits DESC, wiki_language)::INTEGER AS rank, wiki_language, total_edits
  FROM (SELECT server_name AS wiki_language, count(*)::BIGINT AS total_edits FROM silver
        WHERE server_name IS NOT NULL GROUP BY ALL)
  ORDER BY rank LIMIT 10)
