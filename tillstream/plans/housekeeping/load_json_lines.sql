WITH lines AS (
    SELECT CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM (SELECT unnest(string_split(body, chr(10))) AS line
          FROM (SELECT DISTINCT load_id, body FROM insert_files))
), events AS (
    SELECT try_cast(left(doc ->> '$.timestamp', 19) AS TIMESTAMP)::DATE AS event_date,
           coalesce(doc ->> '$.event_type', '') AS event_type,
           coalesce(doc ->> '$.device', '') AS device,
           doc ->> '$.category_id' AS category_id,
           doc ->> '$.brand' AS brand,
           if(event_type = 'checkout', coalesce(try_cast(doc ->> '$.price' AS DOUBLE), 0), 0) AS paid
    FROM lines
    WHERE regexp_full_match(doc ->> '$.timestamp',
                            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
      AND (coalesce(json_type(doc, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
           OR regexp_full_match(doc ->> '$.price', '-?\d+(\.\d+)?'))
)
SELECT event_date, count(*) AS raw_rows, count(*) AS summary_events,
       count(DISTINCT (event_type, device)) AS summary_keys,
       count(category_id) FILTER (event_type = 'checkout') AS category_purchases,
       sum(if(category_id IS NULL, 0, paid)) AS category_revenue,
       count(brand) FILTER (event_type = 'checkout') AS brand_purchases,
       sum(if(brand IS NULL, 0, paid)) AS brand_revenue,
       count(*) FILTER (event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout'))
           AS funnel_events
FROM events
WHERE event_date IS NOT NULL
GROUP BY ALL
