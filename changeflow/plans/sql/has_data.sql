SELECT (SELECT count(*) FROM silver) > 0 AS has_data
