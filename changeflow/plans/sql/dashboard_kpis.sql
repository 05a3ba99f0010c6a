SELECT (SELECT count(*) FROM silver)::BIGINT AS total_edits,
       (SELECT count(*) FROM (SELECT DISTINCT article_title FROM silver))::BIGINT AS unique_articles,
       (SELECT count(DISTINCT server_name) FROM silver)::BIGINT AS active_languages,
       (SELECT count(*) FROM (SELECT DISTINCT batch_id, minute FROM batched))::BIGINT AS time_points,
       (SELECT count(DISTINCT minute) FROM silver)::BIGINT AS distinct_minutes
