SELECT minute, change_type, count(*)::BIGINT AS edits FROM silver GROUP BY ALL
