SELECT server_name, count(*)::BIGINT AS events, count_if(bot IS TRUE)::BIGINT AS bot_events,
       count_if(bot IS TRUE) / count(*) AS bot_share
FROM events GROUP BY ALL
