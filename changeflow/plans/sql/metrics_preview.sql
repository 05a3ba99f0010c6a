SELECT row_number() OVER (ORDER BY batch_id NULLS LAST, namespace_id NULLS LAST, change_type NULLS LAST)::INTEGER AS position,
       batch_id, namespace_id, change_type, event_count, total_size_delta
FROM (SELECT batch_id, namespace_id, change_type, count(*)::BIGINT AS event_count,
             sum(size_change)::BIGINT AS total_size_delta FROM batched GROUP BY ALL)
ORDER BY position LIMIT 30
