SELECT * REPLACE (strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S.%g') AS timestamp,
                  strftime(timezone('UTC', processed_at), '%Y-%m-%d %H:%M:%S.%g') AS processed_at)
FROM raw_events
