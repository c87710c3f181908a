-- with: clicks
WITH hits AS (
    SELECT DISTINCT user_id, timestamp, event_type, split_part(url, '?', 1) AS page
    FROM clicks
    WHERE user_id <> '' AND url IS NOT NULL
), marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
                       > INTERVAL 30 MINUTE, true) AS starts
    FROM hits
), visits AS (
    SELECT first(page ORDER BY timestamp, page) AS landing,
           first(page ORDER BY timestamp DESC, page) AS exit,
           count(*) AS hits
    FROM (
        SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit_no
        FROM marked
    )
    GROUP BY user_id, visit_no
)
SELECT page, count(*) FILTER (lands) AS landings, count(*) FILTER (NOT lands) AS exits,
       count(*) FILTER (lands AND hits = 1) AS bounces, bounces / nullif(landings, 0) AS bounce_rate
FROM (
    SELECT landing AS page, true AS lands, hits FROM visits
    UNION ALL
    SELECT exit, false, hits FROM visits
)
GROUP BY 1
