-- with: topic_events
SELECT event_id,
       event_type,
       user_id,
       timestamp,
       broker_ts,
       count(*) OVER (PARTITION BY event_id) AS copies
FROM topic_events
WHERE event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, msg_partition, msg_offset) = 1
