SELECT 'bronze' AS table_name, NULL::VARCHAR AS label, NULL::VARCHAR AS detail, count(*) AS records FROM records
UNION ALL SELECT 'silver', NULL, NULL, count(*) FROM silver
UNION ALL SELECT 'top_articles', article_title, NULL, count(*) FROM silver GROUP BY article_title
UNION ALL SELECT 'metrics_by_wiki', namespace_id::VARCHAR, change_type, count(*) FROM silver GROUP BY namespace_id, change_type
UNION ALL SELECT 'edits_by_language', server_name, NULL, count(*) FROM silver WHERE server_name IS NOT NULL GROUP BY server_name
UNION ALL SELECT 'edits_timeseries', strftime(minute, '%Y-%m-%dT%H:%M:%SZ'), NULL, count(*) FROM silver GROUP BY minute
