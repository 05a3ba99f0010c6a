SELECT make_timestamp((epoch_us(kafka_timestamp) // 300000000) * 300000000) AS window_start, article_title,
       count(*)::BIGINT AS edits
FROM silver WHERE article_title IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
