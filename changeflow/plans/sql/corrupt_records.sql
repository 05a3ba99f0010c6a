, typed AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, raw, value_kind,
         CASE WHEN value_kind = 'object' THEN
              coalesce(json_type(raw, '$.id') IN ('OBJECT', 'ARRAY'), false)
           OR coalesce(json_type(raw, '$.type') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(raw, '$.title') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(raw, '$.comment') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(raw, '$.user') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(raw, '$.server_name') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(raw, '$.ingestion_timestamp') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(raw, '$.namespace') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
           OR coalesce(json_type(raw, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
           OR coalesce(json_type(raw, '$.bot') NOT IN ('BOOLEAN', 'NULL'), false)
           OR coalesce(json_type(raw, '$.minor') NOT IN ('BOOLEAN', 'NULL'), false)
           OR coalesce(json_type(raw, '$.patrolled') NOT IN ('BOOLEAN', 'NULL'), false)
           OR coalesce(json_type(raw, '$.length') NOT IN ('OBJECT', 'NULL'), false)
           OR coalesce(json_type(raw, '$.revision') NOT IN ('OBJECT', 'NULL'), false)
           OR coalesce(json_type(raw, '$.length.old') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
           OR coalesce(json_type(raw, '$.length.new') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
           OR coalesce(json_type(raw, '$.revision.old') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
           OR coalesce(json_type(raw, '$.revision.new') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
         ELSE false END AS mistyped
  FROM kinds
)
SELECT kafka_topic, kafka_partition, kafka_offset, raw AS raw_json,
       CASE WHEN value_kind = 'empty' THEN 'empty' WHEN value_kind = 'malformed' THEN 'malformed'
            WHEN value_kind IN ('null', 'not_object') THEN 'not_object' ELSE 'mistyped' END AS reason
FROM typed WHERE value_kind <> 'object' OR mistyped
