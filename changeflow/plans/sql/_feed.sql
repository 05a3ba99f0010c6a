-- Shared prelude: the payload of each landed SSE block and its admission outcome (DuckDB).
WITH lines AS (
    SELECT frame_id, capture_file, make_timestamp(epoch_us(received_at)) AS received_at, block,
           list_transform(
               list_filter(list_transform(string_split(block, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                           lambda l: starts_with(l, 'data:')),
               lambda l: regexp_replace(l, '^data: ?', '')) AS data
    FROM feed_frames
),
payloads AS (
    SELECT frame_id, capture_file, received_at,
           CASE WHEN len(data) > 0 THEN array_to_string(data, chr(10)) END AS payload
    FROM lines
),
decided AS (
    SELECT *, payload IS NULL OR NOT regexp_matches(payload, '[^ \t\n\r\f\v]') AS heartbeat,
           CASE WHEN payload IS NULL OR NOT regexp_matches(payload, '[^ \t\n\r\f\v]') THEN NULL
                WHEN NOT json_valid(payload) THEN 'invalid_json'
                WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
                WHEN json_type(payload, '$.title') IS NOT NULL AND json_type(payload, '$.title') <> 'VARCHAR'
                     THEN 'bad_title' END AS reason
    FROM payloads
),
outcomes AS (
    SELECT *, CASE WHEN heartbeat THEN 'skipped' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'sent' END AS outcome,
           CASE WHEN NOT heartbeat AND reason IS NULL AND json_type(payload, '$.title') = 'VARCHAR'
                THEN json_extract_string(payload, '$.title') END AS title
    FROM decided
)
