SELECT server_name, article_title, revision_after AS revision, text_size_after AS text_size, editor_name, event_timestamp
FROM events WHERE server_name IS NOT NULL AND article_title IS NOT NULL AND revision_after IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY server_name, article_title
                           ORDER BY revision_after DESC, kafka_topic, kafka_partition, kafka_offset) = 1
