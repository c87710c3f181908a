-- with: clicks
-- How often a day's path led from one page to the next, or ended there with or without a checkout.
WITH viewed AS (
    SELECT DISTINCT user_id, event_date, timestamp, split_part(url, '?', 1) AS page, bought_at
    FROM (
        SELECT *,
               min(timestamp) FILTER (event_type = 'checkout')
                   OVER (PARTITION BY user_id, event_date) AS bought_at
        FROM clicks
    )
    WHERE user_id <> '' AND event_type IN ('page_view', 'product_view') AND url IS NOT NULL
      AND coalesce(timestamp < bought_at, true)
)
SELECT page, next_page, next_page IS NULL AND bought_at IS NOT NULL AS buys, count(*) AS count
FROM (
    SELECT *,
           lead(page) OVER (PARTITION BY user_id, event_date ORDER BY timestamp, page) AS next_page
    FROM viewed
)
GROUP BY ALL
