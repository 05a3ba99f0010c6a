SELECT batch_id, minute, count(*)::BIGINT AS edits_per_minute FROM batched GROUP BY ALL
