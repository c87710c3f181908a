-- with: checked_messages
-- The valid messages as cleaned events, with their position in the topic, day and what they paid.
SELECT *, timestamp::DATE AS event_date,
       CASE WHEN event_type = 'checkout' THEN coalesce(price, 0) ELSE 0 END AS paid
FROM (
    SELECT coalesce(doc ->> '$.event_id', '') AS event_id,
           lower(doc ->> '$.event_type') AS event_type,
           date_trunc('millisecond',
                      timezone('UTC', try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ))) AS timestamp,
           coalesce(doc ->> '$.user_id', '') AS user_id,
           coalesce(doc ->> '$.session_id', '') AS session_id,
           doc ->> '$.product_id' AS product_id,
           doc ->> '$.product_name' AS product_name,
           doc ->> '$.category_id' AS category_id,
           doc ->> '$.category_name' AS category_name,
           doc ->> '$.brand' AS brand,
           if(json_exists(doc, '$.price'), try_cast(doc ->> '$.price' AS DOUBLE), 0) AS price,
           doc ->> '$.url' AS url,
           if(json_exists(doc, '$.referrer'), doc ->> '$.referrer', 'direct') AS referrer,
           doc ->> '$.search_query' AS search_query,
           if(json_exists(doc, '$.device'), coalesce(doc ->> '$.device', ''), 'unknown') AS device,
           broker_ts, msg_partition, msg_offset
    FROM checked_messages
    WHERE reason IS NULL
)
