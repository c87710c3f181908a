-- Raw events with their times as UTC wall-clock values, their day and month, and what they paid.
SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp,
                  timezone('UTC', processed_at) AS processed_at),
       timezone('UTC', timestamp)::DATE AS event_date,
       strftime(timezone('UTC', timestamp), '%Y%m')::INT AS month_key,
       CASE WHEN event_type = 'checkout' THEN coalesce(price, 0) ELSE 0 END AS paid
FROM raw_events
