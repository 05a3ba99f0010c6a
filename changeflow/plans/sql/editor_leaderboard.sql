SELECT row_number() OVER (ORDER BY edits DESC, editor_name)::INTEGER AS rank, editor_name, edits, bytes_added, hosts
FROM (SELECT editor_name, count(*)::BIGINT AS edits,
             coalesce(sum(CASE WHEN size_change > 0 THEN size_change END), 0)::BIGINT AS bytes_added,
             count(DISTINCT server_name)::BIGINT AS hosts
      FROM silver WHERE editor_name IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 20
