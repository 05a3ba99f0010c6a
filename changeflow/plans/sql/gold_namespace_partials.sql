SELECT batch_id, namespace_id, change_type, count(*)::BIGINT AS event_count,
       sum(is_minor_edit::BIGINT)::BIGINT AS minor_edits, sum(is_patrolled::BIGINT)::BIGINT AS patrolled_edits,
       sum(size_change)::BIGINT AS total_size_delta, sum(text_size_after)::BIGINT AS total_chars_after,
       count_if(is_minor_edit IS TRUE)::BIGINT AS minor_edit_count,
       count_if(is_patrolled IS TRUE)::BIGINT AS patrolled_edit_count, namespace_id::VARCHAR AS namespace_label
FROM batched GROUP BY batch_id, namespace_id, change_type
