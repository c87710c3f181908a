-- Every message with its parsed payload and the first reason to refuse it, if there is one.
WITH texts AS (
    SELECT * REPLACE (timezone('UTC', broker_ts) AS broker_ts), try(decode(payload)) AS body
    FROM topic_messages
), documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM texts
)
SELECT *, CASE
    WHEN doc IS NULL THEN 'bad_json'
    WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
    WHEN NOT list_has_all(json_keys(doc), ['event_type', 'user_id', 'timestamp'])
        THEN 'missing_required'
    WHEN json_type(doc, '$.event_type') <> 'VARCHAR' THEN 'bad_event_type'
    WHEN try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ) IS NULL
      OR NOT regexp_full_match(doc ->> '$.timestamp',
                               '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN 'bad_timestamp'
    WHEN json_type(doc, '$.price') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
     AND NOT regexp_full_match(doc ->> '$.price', '-?\d+(\.\d+)?') THEN 'bad_price'
END AS reason
FROM documents
