, made AS (
    SELECT *, make_timestamp((epoch_us(kafka_timestamp) // 3600000000) * 3600000000) AS hour FROM events
    WHERE server_name IS NOT NULL AND article_title IS NOT NULL AND revision_after IS NOT NULL),
hours AS (SELECT DISTINCT server_name, hour FROM made),
state AS (
    SELECT h.server_name, h.hour, m.text_size_after FROM hours h JOIN made m ON m.server_name = h.server_name AND m.hour <= h.hour
    QUALIFY row_number() OVER (PARTITION BY h.server_name, h.hour, m.article_title
                               ORDER BY revision_after DESC, kafka_topic, kafka_partition, kafka_offset) = 1)
SELECT server_name, hour, count(*) AS pages, coalesce(sum(text_size_after), 0)::BIGINT AS text_size FROM state GROUP BY ALL
