SELECT minute, count(DISTINCT batch_id)::BIGINT AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(*)::BIGINT AS edits
FROM batched GROUP BY minute
