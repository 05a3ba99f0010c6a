, bots AS (SELECT editor_name FROM events WHERE editor_name IS NOT NULL GROUP BY editor_name HAVING bool_and(bot))
SELECT article_title, count(*) AS counted_edits, count(b.editor_name) AS retracted_edits, count(*) - count(b.editor_name) AS total_edits
FROM silver s LEFT JOIN bots b ON s.editor_name = b.editor_name GROUP BY article_title
