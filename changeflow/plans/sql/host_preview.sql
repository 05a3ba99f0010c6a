SELECT row_number() OVER (ORDER BY batch_id, edit_count DESC, wiki_language)::INTEGER AS position,
       batch_id, wiki_language, edit_count
FROM (SELECT batch_id, server_name AS wiki_language, count(*)::BIGINT AS edit_count FROM batched
      WHERE server_name IS NOT NULL GROUP BY ALL)
ORDER BY position LIMIT 30
