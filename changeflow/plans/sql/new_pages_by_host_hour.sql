SELECT server_name, make_timestamp((event_timestamp // 3600) * 3600 * 1000000) AS hour, count(*)::BIGINT AS new_pages
FROM silver WHERE change_type = 'new' AND server_name IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL
