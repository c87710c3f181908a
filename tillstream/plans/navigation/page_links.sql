-- How often visitors moved from one of the site's pages to another.
SELECT split_part(referrer, '?', 1) AS source, split_part(url, '?', 1) AS target, count(*) AS links
FROM raw_events
WHERE event_type IN ('page_view', 'product_view') AND referrer LIKE '/%' AND url LIKE '/%'
  AND source <> target
GROUP BY 1, 2
