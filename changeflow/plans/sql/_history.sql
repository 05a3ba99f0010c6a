-- Shared prelude: stored host partials, each counted once (DuckDB).
WITH partials AS (SELECT DISTINCT batch_id, epoch_us(planned_at) AS planned, wiki_language, edit_count FROM gold_host_history)
