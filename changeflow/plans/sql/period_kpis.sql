, hourly AS (SELECT *, epoch(date_trunc('hour', kafka_timestamp))::BIGINT // 3600 AS h FROM silver),
hours AS (SELECT DISTINCT h FROM hourly)
SELECT make_timestamp(s.h * 3600000000) AS period_start, make_timestamp((e.h + 1) * 3600000000) AS period_end,
       count(*) AS total_edits, count(DISTINCT server_name) AS active_languages,
       count(DISTINCT article_title) + max((article_title IS NULL)::INT) AS unique_articles
FROM hours s JOIN hours e ON e.h BETWEEN s.h AND s.h + 23 JOIN hourly x ON x.h BETWEEN s.h AND e.h
GROUP BY s.h, e.h
