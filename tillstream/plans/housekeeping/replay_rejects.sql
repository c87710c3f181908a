-- with: checked_messages
WITH mended AS (
    SELECT *, doc ->> '$.timestamp' AS time_text,
           CASE
               WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                AND regexp_full_match(time_text, '\d{13}')
                   THEN epoch_ms(try_cast(time_text AS BIGINT))
               WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                   THEN try_cast(time_text AS TIMESTAMP)
               WHEN reason = 'bad_price' THEN timezone('UTC', try_cast(time_text AS TIMESTAMPTZ))
           END AS moment,
           regexp_replace(doc ->> '$.price', '^(\d+),(\d\d?)$', '\1.\2') AS price_text,
           CASE
               WHEN reason NOT IN ('bad_timestamp', 'bad_price') THEN reason
               WHEN moment IS NULL THEN 'bad_timestamp'
               WHEN json_type(doc, '$.price') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                AND NOT regexp_full_match(price_text, '-?\d+(\.\d+)?') THEN 'bad_price'
               ELSE 'stored'
           END AS outcome
    FROM checked_messages
    WHERE reason IS NOT NULL
)
SELECT msg_partition, msg_offset, reason AS first_reason, outcome,
       if(outcome = 'stored', coalesce(doc ->> '$.event_id', ''), NULL) AS event_id,
       if(outcome = 'stored', lower(doc ->> '$.event_type'), NULL) AS event_type,
       if(outcome = 'stored', date_trunc('millisecond', moment), NULL) AS timestamp,
       if(outcome = 'stored', if(json_exists(doc, '$.price'), try_cast(price_text AS DOUBLE), 0), NULL)
           AS price
FROM mended
