SELECT server_name, count(*)::BIGINT AS edits, count_if(reverting)::BIGINT AS reverts, count_if(reverting) / count(*) AS revert_rate
FROM (
    SELECT server_name,
           coalesce(contains(lower(edit_summary), 'revert'), false)
           OR coalesce(size_change <> 0 AND (server_name, revision_before, -size_change) IN (
                  SELECT (server_name, revision_after, text_size_after - text_size_before) FROM events
                  WHERE server_name IS NOT NULL AND revision_after IS NOT NULL AND text_size_after - text_size_before IS NOT NULL), false) AS reverting
    FROM silver WHERE change_type = 'edit')
GROUP BY ALL
