WITH top_keys AS (
    SELECT msg_partition, message_key AS top_key, count(*) AS top_count
    FROM topic_messages
    WHERE message_key IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY count(*) DESC, message_key) = 1
)
SELECT msg_partition,
       count(*) AS messages,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) - count(message_key) AS null_keys, count(DISTINCT message_key) AS distinct_keys,
       top_key, coalesce(top_count, 0) AS top_key_messages
FROM topic_messages LEFT JOIN top_keys USING (msg_partition)
GROUP BY ALL
