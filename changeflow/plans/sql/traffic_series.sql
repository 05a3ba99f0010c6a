SELECT row_number() OVER (ORDER BY minute)::INTEGER AS rank, minute, count(*)::BIGINT AS edits_per_minute
FROM silver GROUP BY minute
