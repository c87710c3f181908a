-- with: checked_messages
SELECT field_name,
       CASE WHEN stored_as = 'VARCHAR' THEN 'string'
            WHEN stored_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(stored_as) END AS kind,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       field_name IN ('event_id', 'event_type', 'timestamp', 'user_id', 'session_id', 'product_id',
                      'product_name', 'category_id', 'category_name', 'brand', 'price', 'url',
                      'referrer', 'search_query', 'device') AS known
FROM (
    SELECT broker_ts,
           unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS stored_as
    FROM checked_messages
    WHERE json_type(doc) = 'OBJECT'
)
GROUP BY ALL
