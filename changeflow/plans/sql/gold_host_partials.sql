SELECT batch_id, server_name AS wiki_language, count(*)::BIGINT AS edit_count FROM batched
WHERE server_name IS NOT NULL GROUP BY ALL
