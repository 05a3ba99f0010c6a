SELECT make_timestamp((epoch_us(kafka_timestamp) // 3600000000) * 3600000000) AS hour, namespace_id,
       count(*)::BIGINT AS edits
FROM silver GROUP BY ALL
