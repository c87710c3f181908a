-- with: topic_events
SELECT event_date,
       event_type,
       count(*) AS stored_rows,
       count(DISTINCT nullif(event_id, '')) AS event_ids
FROM topic_events
GROUP BY ALL
