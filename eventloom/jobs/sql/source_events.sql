SELECT
    msg_partition,
    count(*) AS n_messages,
    count(*) - count(msg_value) AS n_null_values,
    CAST(coalesce(sum(strlen(msg_value)), 0) AS BIGINT) AS value_bytes,
    min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS commit_offset
FROM event_messages
GROUP BY msg_partition
