SELECT server_name, minute, count(*)::BIGINT AS edits FROM silver GROUP BY ALL
