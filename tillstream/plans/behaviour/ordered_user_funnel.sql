-- with: clicks
WITH first_step AS (
    SELECT user_id, event_date, min(timestamp) AS viewed FROM clicks
    WHERE user_id <> '' AND event_type = 'page_view'
    GROUP BY ALL
), steps AS (
    SELECT *,
        (SELECT min(timestamp)
         FROM clicks c WHERE c.user_id = s.user_id AND c.event_date = s.event_date
           AND event_type = 'product_view' AND timestamp > s.viewed) AS looked
    FROM first_step s
), carted AS (
    SELECT *,
        (SELECT min(timestamp)
         FROM clicks c WHERE c.user_id = s.user_id AND c.event_date = s.event_date
           AND event_type = 'add_to_cart' AND timestamp > s.looked) AS added
    FROM steps s
), finished AS (
    SELECT *,
        (SELECT min(timestamp)
         FROM clicks c WHERE c.user_id = s.user_id AND c.event_date = s.event_date
           AND event_type = 'checkout' AND timestamp > s.added) AS bought
    FROM carted s
)
SELECT event_date,
       count(viewed) AS viewed_page,
       count(looked) AS viewed_product,
       count(added) AS added_to_cart,
       count(bought) AS checked_out, avg((epoch_us(bought) - epoch_us(viewed)) / 1e6) AS avg_seconds
FROM finished
GROUP BY ALL
