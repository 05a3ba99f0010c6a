-- prelude: _history
SELECT wiki_language, make_timestamp(planned)::DATE AS day, sum(edit_count)::BIGINT AS total_edits FROM partials GROUP BY ALL
