, counts AS (SELECT minute, count(*)::BIGINT AS n FROM silver GROUP BY minute),
grid AS (SELECT unnest(generate_series((SELECT min(minute) FROM counts), (SELECT max(minute) FROM counts),
                                       INTERVAL 1 MINUTE)) AS minute)
SELECT g.minute, coalesce(c.n, 0)::BIGINT AS edits_per_minute FROM grid g LEFT JOIN counts c USING (minute)
WHERE g.minute IS NOT NULL
