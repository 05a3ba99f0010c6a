, reverts AS (
    SELECT server_name, article_title, editor_name, revision_before, revision_after FROM silver
    WHERE change_type = 'edit' AND (
        coalesce(contains(lower(edit_summary), 'revert'), false)
        OR coalesce(size_change <> 0 AND (server_name, revision_before, -size_change) IN (
               SELECT (server_name, revision_after, text_size_after - text_size_before) FROM events
               WHERE server_name IS NOT NULL AND revision_after IS NOT NULL AND text_size_after - text_size_before IS NOT NULL), false))
)
SELECT r.server_name, r.article_title, least(r.editor_name, e.editor_name) AS editor_a, greatest(r.editor_name, e.editor_name) AS editor_b,
       count(DISTINCT CASE WHEN r.editor_name < e.editor_name THEN r.revision_after END)::BIGINT AS reverts_by_a,
       count(DISTINCT CASE WHEN r.editor_name > e.editor_name THEN r.revision_after END)::BIGINT AS reverts_by_b
FROM reverts r JOIN events e ON r.server_name = e.server_name AND r.article_title = e.article_title
     AND r.revision_before = e.revision_after AND r.editor_name <> e.editor_name
GROUP BY ALL HAVING reverts_by_a > 0 AND reverts_by_b > 0
