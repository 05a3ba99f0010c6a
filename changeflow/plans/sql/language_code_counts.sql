SELECT split_part(server_name, '.', 1) AS language_code, count(*)::BIGINT AS edit_count
FROM silver WHERE server_name IS NOT NULL GROUP BY ALL
