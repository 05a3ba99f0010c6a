-- prelude: _feed
, fields AS (
    SELECT CASE WHEN json_type(payload, '$.type') = 'VARCHAR' THEN json_extract_string(payload, '$.type') END AS change_type,
           CASE WHEN json_type(payload, '$.namespace') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(payload, '$.namespace')::VARCHAR AS BIGINT) END AS namespace_id,
           CASE WHEN json_type(payload, '$.bot') = 'BOOLEAN' THEN json_extract(payload, '$.bot')::BOOLEAN END AS bot,
           CASE WHEN json_type(payload, '$.minor') = 'BOOLEAN' THEN json_extract(payload, '$.minor')::BOOLEAN END AS minor,
           CASE WHEN json_type(payload, '$.patrolled') = 'BOOLEAN' THEN json_extract(payload, '$.patrolled')::BOOLEAN END AS patrolled,
           CASE WHEN json_type(payload, '$.length.old') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(payload, '$.length.old')::VARCHAR AS BIGINT) END AS before,
           CASE WHEN json_type(payload, '$.length.new') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(payload, '$.length.new')::VARCHAR AS BIGINT) END AS after
    FROM outcomes WHERE outcome = 'sent')
SELECT namespace_id, change_type, count(*) AS event_count, sum(minor::INT)::BIGINT AS minor_edits, sum(patrolled::INT)::BIGINT AS patrolled_edits,
       sum(after - before)::BIGINT AS total_size_delta, sum(after)::BIGINT AS total_chars_after,
       count(*) FILTER (minor) AS minor_edit_count, count(*) FILTER (patrolled) AS patrolled_edit_count, namespace_id::VARCHAR AS namespace_label
FROM fields WHERE bot IS NOT TRUE GROUP BY namespace_id, change_type
