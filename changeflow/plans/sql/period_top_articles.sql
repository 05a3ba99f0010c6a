, hourly AS (SELECT epoch(date_trunc('hour', kafka_timestamp))::BIGINT // 3600 AS h, article_title, count(*) AS n FROM silver GROUP BY ALL),
hours AS (SELECT DISTINCT h FROM hourly),
totals AS (
    SELECT s.h AS s, e.h AS e, article_title, sum(n)::BIGINT AS total_edits
    FROM hours s JOIN hours e ON e.h BETWEEN s.h AND s.h + 23 JOIN hourly x ON x.h BETWEEN s.h AND e.h
    GROUP BY ALL)
SELECT make_timestamp(s * 3600000000) AS period_start, make_timestamp((e + 1) * 3600000000) AS period_end,
       (row_number() OVER (PARTITION BY s, e ORDER BY total_edits DESC, article_title ASC NULLS LAST))::INT AS rank, article_title, total_edits
FROM totals QUALIFY rank <= 10
