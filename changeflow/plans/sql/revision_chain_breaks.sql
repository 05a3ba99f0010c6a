, revs AS (
  SELECT DISTINCT server_name, article_title, revision_before, revision_after FROM events
  WHERE server_name IS NOT NULL AND article_title IS NOT NULL AND revision_after IS NOT NULL
), ordered AS (
  SELECT *, lag(revision_after) OVER (PARTITION BY server_name, article_title
                                      ORDER BY revision_after, revision_before NULLS FIRST) AS previous_after
  FROM revs
)
SELECT server_name, article_title, revision_before, revision_after, previous_after FROM ordered
WHERE previous_after IS NOT NULL AND revision_before IS NOT NULL AND revision_before <> previous_after
