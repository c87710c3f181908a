-- with: clicks
SELECT day AS event_date,
       (SELECT count(*) FROM clicks WHERE event_date = day) AS raw_rows,
       (SELECT coalesce(sum(event_count), 0)::BIGINT FROM daily_increments WHERE event_date = day)
           AS summary_events,
       (SELECT count(DISTINCT user_id)
        FROM (SELECT event_date, unnest(user_ids) AS user_id FROM daily_increments)
        WHERE event_date = day) AS unique_users,
       (SELECT coalesce(sum(total_revenue), 0) FROM category_increments WHERE event_date = day)
           AS category_revenue,
       (SELECT coalesce(sum(total_revenue), 0) FROM brand_increments WHERE event_date = day)
           AS brand_revenue,
       (SELECT coalesce(sum(checkouts), 0)::BIGINT FROM funnel_increments
        WHERE timezone('UTC', event_hour)::DATE = day) AS funnel_checkouts
FROM (SELECT unnest(generate_series(DATE '2026-01-20', DATE '2026-02-10', INTERVAL 1 DAY))::DATE AS day)
