SELECT server_name AS wiki_language, count(*)::BIGINT AS total_edits FROM silver WHERE server_name IS NOT NULL GROUP BY ALL
