, counts AS (SELECT minute, count(*)::BIGINT AS n FROM silver GROUP BY minute),
grid AS (SELECT unnest(generate_series((SELECT min(minute) FROM counts), (SELECT max(minute) FROM counts),
                                       INTERVAL 1 MINUTE)) AS minute),
series AS (SELECT g.minute, coalesce(c.n, 0)::BIGINT AS edits FROM grid g LEFT JOIN counts c USING (minute)
           WHERE g.minute IS NOT NULL),
stats AS (
  SELECT minute, edits,
         count(*) OVER w AS k, avg(edits) OVER w AS baseline_mean, stddev_pop(edits) OVER w AS baseline_std
  FROM series WINDOW w AS (ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT minute, edits, baseline_mean, baseline_std FROM stats
WHERE k = 60 AND edits > baseline_mean + 3 * baseline_std
