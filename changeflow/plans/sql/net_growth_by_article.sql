SELECT row_number() OVER (ORDER BY net_size_change DESC, server_name, article_title)::INTEGER AS rank,
       server_name, article_title, net_size_change, edits
FROM (SELECT server_name, article_title, sum(size_change)::BIGINT AS net_size_change, count(*)::BIGINT AS edits
      FROM silver WHERE server_name IS NOT NULL AND article_title IS NOT NULL AND size_change IS NOT NULL
      GROUP BY ALL)
ORDER BY rank LIMIT 20
