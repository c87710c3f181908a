-- with: clicks
WITH searched AS (
    SELECT month_key,
           user_id,
           trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' ') AS phrase,
           EXISTS (FROM clicks c
                   WHERE c.user_id = s.user_id AND c.user_id <> '' AND c.event_type = 'checkout'
                     AND c.timestamp > s.timestamp
                     AND c.timestamp <= s.timestamp + INTERVAL 30 MINUTE) AS bought
    FROM clicks s
    WHERE event_type = 'search'
)
SELECT month_key,
       (row_number() OVER (PARTITION BY month_key ORDER BY count(*) DESC, phrase))::INT AS place,
       phrase,
       count(*) AS searches,
       count(DISTINCT nullif(user_id, '')) AS users,
       count(*) FILTER (bought) AS converted
FROM searched
WHERE phrase <> ''
GROUP BY month_key, phrase
QUALIFY place <= 100
