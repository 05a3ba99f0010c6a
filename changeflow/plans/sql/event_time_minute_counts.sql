SELECT make_timestamp((event_timestamp // 60) * 60 * 1000000) AS minute, count(*)::BIGINT AS edits
FROM silver WHERE event_timestamp IS NOT NULL GROUP BY ALL
