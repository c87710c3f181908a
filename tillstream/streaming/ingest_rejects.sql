-- with: checked_messages
SELECT msg_partition, msg_offset, reason, payload FROM checked_messages WHERE reason IS NOT NULL
