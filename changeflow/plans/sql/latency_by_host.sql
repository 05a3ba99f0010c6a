, lat AS (
  SELECT server_name, epoch_us(coalesce(try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f%z'),
                       try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S%z'))) - event_timestamp * 1000000 AS v
  FROM silver WHERE server_name IS NOT NULL
), ranked AS (
  SELECT server_name, v, row_number() OVER (PARTITION BY server_name ORDER BY v) AS r,
         count(*) OVER (PARTITION BY server_name) AS n
  FROM lat WHERE v IS NOT NULL
)
SELECT server_name, max(n)::BIGINT AS events,
       max(CASE WHEN r = greatest(1, ceil(0.5 * n)) THEN v END)::BIGINT AS p50_us,
       max(CASE WHEN r = greatest(1, ceil(0.95 * n)) THEN v END)::BIGINT AS p95_us,
       max(v)::BIGINT AS max_us
FROM ranked GROUP BY server_name
