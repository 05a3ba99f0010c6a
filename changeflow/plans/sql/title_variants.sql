SELECT server_name, normal_title, count(DISTINCT article_title)::BIGINT AS spellings, count(*)::BIGINT AS edits
FROM (SELECT server_name, article_title, replace(nfc_normalize(article_title), '_', ' ') AS normal_title
      FROM silver WHERE server_name IS NOT NULL AND article_title IS NOT NULL)
GROUP BY ALL HAVING count(DISTINCT article_title) >= 2
