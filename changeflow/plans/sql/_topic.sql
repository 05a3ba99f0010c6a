-- Shared prelude: the topic's records, their JSON kind and typed event fields,
-- Silver rows and the micro-batch of each record (DuckDB).
WITH records AS (
    SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM broker_records
),
texts AS (
    SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
           make_timestamp(epoch_us("timestamp")) AS kafka_timestamp, key, value,
           CASE WHEN value IS NULL THEN NULL
                WHEN try(decode(value)) IS NOT NULL THEN decode(value)
                ELSE replace(replace(replace(replace(replace(replace(
                     regexp_replace(value::VARCHAR, '\\x[89A-F][0-9A-F]', '�', 'g'),
                     '\x22', '"'), '\x27', ''''), '\x0A', chr(10)), '\x09', chr(9)),
                     '\x0D', chr(13)), '\x5C', '\')
           END AS raw
    FROM records
),
kinds AS (
    SELECT *,
           CASE WHEN raw IS NULL OR NOT regexp_matches(raw, '[^ \t\n\r\f\v]') THEN 'empty'
                WHEN NOT json_valid(raw) THEN 'malformed'
                WHEN json_type(raw) = 'NULL' THEN 'null'
                WHEN json_type(raw) = 'OBJECT' THEN 'object'
                ELSE 'not_object' END AS value_kind
    FROM texts
),
objects AS (
    SELECT *, CASE WHEN value_kind = 'object' THEN raw END AS doc FROM kinds
),
events AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, key, raw, value_kind, doc,
        CASE WHEN json_type(doc, '$.id') IN ('VARCHAR') THEN json_extract_string(doc, '$.id')
             WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                  THEN json_extract(doc, '$.id')::VARCHAR END AS event_id,
        CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type') END AS change_type,
        CASE WHEN json_type(doc, '$.namespace') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(doc, '$.namespace')::VARCHAR AS BIGINT) END AS namespace_id,
        CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN json_extract_string(doc, '$.title') END AS article_title,
        CASE WHEN json_type(doc, '$.comment') = 'VARCHAR' THEN json_extract_string(doc, '$.comment') END AS edit_summary,
        CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(doc, '$.timestamp')::VARCHAR AS BIGINT) END AS event_timestamp,
        CASE WHEN json_type(doc, '$.user') = 'VARCHAR' THEN json_extract_string(doc, '$.user') END AS editor_name,
        CASE WHEN json_type(doc, '$.bot') = 'BOOLEAN' THEN json_extract(doc, '$.bot')::BOOLEAN END AS bot,
        CASE WHEN json_type(doc, '$.minor') = 'BOOLEAN' THEN json_extract(doc, '$.minor')::BOOLEAN END AS is_minor_edit,
        CASE WHEN json_type(doc, '$.patrolled') = 'BOOLEAN' THEN json_extract(doc, '$.patrolled')::BOOLEAN END AS is_patrolled,
        CASE WHEN json_type(doc, '$.length.old') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(doc, '$.length.old')::VARCHAR AS BIGINT) END AS text_size_before,
        CASE WHEN json_type(doc, '$.length.new') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(doc, '$.length.new')::VARCHAR AS BIGINT) END AS text_size_after,
        CASE WHEN json_type(doc, '$.revision.old') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(doc, '$.revision.old')::VARCHAR AS BIGINT) END AS revision_before,
        CASE WHEN json_type(doc, '$.revision.new') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(doc, '$.revision.new')::VARCHAR AS BIGINT) END AS revision_after,
        CASE WHEN json_type(doc, '$.ingestion_timestamp') = 'VARCHAR'
             THEN json_extract_string(doc, '$.ingestion_timestamp') END AS ingestion_timestamp,
        CASE WHEN json_type(doc, '$.server_name') = 'VARCHAR' THEN json_extract_string(doc, '$.server_name') END AS server_name
    FROM objects
    WHERE value_kind NOT IN ('empty', 'null')
),
silver AS (
    SELECT *, text_size_after - text_size_before AS size_change,
           make_timestamp((epoch_us(kafka_timestamp) // 60000000) * 60000000) AS minute
    FROM events WHERE bot IS NOT TRUE
),
ranges AS (
    SELECT DISTINCT batch_id, topic, kafka_partition, start_offset, end_offset FROM batch_offsets
),
batched AS (
    SELECT s.*, r.batch_id FROM silver s JOIN ranges r
      ON s.kafka_topic = r.topic AND s.kafka_partition = r.kafka_partition
     AND s.kafka_offset >= r.start_offset AND s.kafka_offset < r.end_offset
)
