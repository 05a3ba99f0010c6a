SELECT event_id, change_type, namespace_id, article_title, edit_summary, event_timestamp, editor_name,
       is_minor_edit, is_patrolled, text_size_before, text_size_after, size_change, revision_before,
       revision_after, ingestion_timestamp, server_name, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
FROM (SELECT *, CASE WHEN server_name IS NULL OR event_id IS NULL THEN 1
                     ELSE row_number() OVER (PARTITION BY server_name, event_id ORDER BY kafka_partition, kafka_offset) END AS n
      FROM silver)
WHERE n = 1
