-- with: funnel_hours, conversion_funnel
WITH hours AS (
    SELECT event_hour, mart.counts AS mart, raw.counts AS raw
    FROM (
        SELECT event_hour, [page_views, product_views, add_to_cart, checkouts] AS counts
        FROM funnel_hours
    ) mart
    FULL JOIN (
        SELECT event_hour, [page_views, product_views, add_to_cart, checkouts] AS counts
        FROM conversion_funnel
    ) raw
    USING (event_hour)
)
SELECT event_hour::DATE AS event_date,
       coalesce(sum(list_sum(mart)), 0)::BIGINT AS mart_total,
       coalesce(sum(list_sum(raw)), 0)::BIGINT AS raw_total,
       count(*) FILTER (coalesce(mart, [0, 0, 0, 0]) <> coalesce(raw, [0, 0, 0, 0]))
           AS differing_hours,
       CASE WHEN count(raw) = 0 THEN 'mart_only' WHEN count(mart) = 0 THEN 'raw_only'
            WHEN differing_hours = 0 THEN 'equal' ELSE 'differs' END AS status
FROM hours
GROUP BY 1
