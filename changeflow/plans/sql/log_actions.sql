SELECT CASE WHEN json_type(doc, '$.log_type') = 'VARCHAR' THEN json_extract_string(doc, '$.log_type') END AS log_type,
       CASE WHEN json_type(doc, '$.log_action') = 'VARCHAR' THEN json_extract_string(doc, '$.log_action') END AS log_action,
       count(*)::BIGINT AS events, count_if(bot IS TRUE)::BIGINT AS bot_events
FROM events WHERE change_type = 'log' GROUP BY ALL
