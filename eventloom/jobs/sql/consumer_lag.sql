WITH positioned AS (
    SELECT
        *,
        CAST(partition_nm AS INTEGER) AS msg_partition,
        CAST(offset_nm AS BIGINT) AS msg_offset
    FROM audit_history
    WHERE regexp_full_match(partition_nm, '[0-9]{1,9}')
        AND regexp_full_match(offset_nm, '[0-9]{1,18}')
),
commits AS (
    SELECT msg_partition, max(msg_offset) + 1 AS committed_offset
    FROM positioned
    WHERE stat <> 'Process Started'
    GROUP BY msg_partition
),
messages AS (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS waits
    FROM event_messages
    LEFT JOIN commits USING (msg_partition)
)
SELECT
    msg_partition,
    max(msg_offset) + 1 AS end_offset,
    committed_offset,
    count(*) FILTER (waits) AS n_waiting,
    min(received_at) FILTER (waits) AS oldest_waiting_at
FROM messages
GROUP BY msg_partition, committed_offset
