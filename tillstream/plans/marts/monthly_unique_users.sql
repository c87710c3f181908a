SELECT month_key,
       coalesce(event_type, '(all)') AS event_type,
       coalesce(device, '(all)') AS device,
       events AS event_count,
       unique_users
FROM (
    SELECT month_key, event_type, device, sum(event_count)::BIGINT AS events,
           len(list_distinct(flatten(list(user_ids)))) AS unique_users
    FROM (SELECT *, strftime(event_date, '%Y%m')::INT AS month_key FROM daily_increments)
    GROUP BY month_key, CUBE (event_type, device)
)
