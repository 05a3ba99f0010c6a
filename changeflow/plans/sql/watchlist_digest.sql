, made AS (
    SELECT server_name, article_title, revision_after AS revision, text_size_after AS size, editor_name, bot FROM events
    WHERE server_name IS NOT NULL AND article_title IS NOT NULL AND revision_after IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_name, article_title, revision_after ORDER BY kafka_topic, kafka_partition, kafka_offset) = 1),
own AS (
    SELECT server_name, article_title, editor_name, max(revision) AS last_own_revision FROM made
    WHERE editor_name IS NOT NULL GROUP BY ALL HAVING bool_or(bot IS NOT TRUE)),
since AS (
    SELECT o.*, max(m.revision) AS newest_revision, count(*) AS new_revisions, count(DISTINCT m.editor_name) AS new_editors
    FROM own o JOIN made m USING (server_name, article_title) WHERE m.revision > o.last_own_revision
    GROUP BY o.server_name, o.article_title, o.editor_name, o.last_own_revision)
SELECT s.server_name, s.article_title, s.editor_name, s.last_own_revision, s.newest_revision, s.new_revisions, s.new_editors,
       n.size - l.size AS size_change FROM since s
JOIN made n ON (n.server_name, n.article_title, n.revision) = (s.server_name, s.article_title, s.newest_revision)
JOIN made l ON (l.server_name, l.article_title, l.revision) = (s.server_name, s.article_title, s.last_own_revision)
