SELECT server_name, count(*)::BIGINT AS flagged, count_if(NOT is_patrolled)::BIGINT AS unpatrolled,
       count_if(NOT is_patrolled) / count(*) AS unpatrolled_share
FROM silver WHERE server_name IS NOT NULL AND is_patrolled IS NOT NULL GROUP BY ALL
