, done AS (SELECT * FROM batched WHERE batch_id IN (SELECT batch_id FROM batch_commits)),
titles AS (SELECT article_title AS label, count(*) AS value FROM done GROUP BY ALL),
hosts AS (SELECT server_name AS label, count(*) AS value FROM done WHERE server_name IS NOT NULL GROUP BY ALL),
minutes AS (SELECT minute, count(*) AS value FROM done GROUP BY ALL),
figures AS (
    SELECT 'kpi' AS section, 1 AS position, 'total_edits' AS label, (SELECT count(*) FROM done) AS value
    UNION ALL SELECT 'kpi', 2, 'unique_articles', (SELECT count(*) FROM titles)
    UNION ALL SELECT 'kpi', 3, 'active_languages', (SELECT count(*) FROM hosts)
    UNION ALL SELECT 'kpi', 4, 'time_points', (SELECT count(*) FROM (SELECT DISTINCT batch_id, minute FROM done))
    UNION ALL (SELECT 'top_articles', row_number() OVER (ORDER BY value DESC, label NULLS LAST) AS n, label, value FROM titles QUALIFY n <= 10)
    UNION ALL (SELECT 'top_languages', row_number() OVER (ORDER BY value DESC, label) AS n, label, value FROM hosts QUALIFY n <= 20)
    UNION ALL SELECT 'traffic', row_number() OVER (ORDER BY minute), strftime(minute, '%Y-%m-%dT%H:%M:%SZ'), value FROM minutes
)
SELECT section, position::INT AS position, label, value::BIGINT AS value FROM figures WHERE EXISTS (SELECT 1 FROM done)
