, per_key AS (SELECT key, count(*) AS records, count(DISTINCT kafka_partition) AS partitions FROM texts GROUP BY key)
SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS record_key, records::BIGINT AS records,
       records / (SELECT count(*) FROM texts) AS share, partitions::BIGINT AS partitions
FROM per_key WHERE records >= 0.01 * (SELECT count(*) FROM texts)
