-- with: checked_messages
WITH reached AS (
    SELECT date_trunc('hour', broker_ts) AS broker_hour,
           CASE WHEN reason IN ('bad_json', 'not_object') THEN 1
                WHEN reason = 'missing_required' THEN 2
                WHEN reason IN ('bad_event_type', 'bad_timestamp') THEN 3
                WHEN reason = 'bad_price' THEN 4
                ELSE 5 END AS stopped_at
    FROM checked_messages
)
SELECT broker_hour, stage,
       count(*) FILTER (stopped_at >= stage_no) AS received,
       count(*) FILTER (stopped_at > stage_no) AS sent,
       count(*) FILTER (stopped_at = stage_no) AS dropped
FROM reached,
     (VALUES (1, 'decode'), (2, 'validate'), (3, 'enrich'), (4, 'store')) stages (stage_no, stage)
GROUP BY ALL
