SELECT if(coalesce(referrer, '') = '', 'direct', split_part(referrer, '?', 1)) AS from_page,
       split_part(url, '?', 1) AS to_page,
       count(*) AS hits,
       count(DISTINCT nullif(user_id, '')) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM raw_events
WHERE event_type IN ('page_view', 'product_view') AND url IS NOT NULL
GROUP BY 1, 2
