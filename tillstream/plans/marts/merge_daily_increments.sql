SELECT event_date, event_type, device, sum(event_count)::BIGINT AS event_count,
       len(list_distinct(flatten(list(user_ids)))) AS unique_users
FROM daily_increments
GROUP BY ALL
