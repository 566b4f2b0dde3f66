WITH positioned AS (
    SELECT
        *,
        CAST(partition_nm AS INTEGER) AS msg_partition,
        CAST(offset_nm AS BIGINT) AS msg_offset
    FROM audit_history
    WHERE regexp_full_match(partition_nm, '[0-9]{1,9}')
        AND regexp_full_match(offset_nm, '[0-9]{1,18}')
),
stuck AS (
    SELECT
        msg_partition,
        msg_offset,
        min(evnt_id) AS evnt_id,
        min(audit_ts) AS started_at,
        count(DISTINCT audit_ts) AS n_starts
    FROM positioned
    GROUP BY msg_partition, msg_offset
    HAVING bool_and(stat = 'Process Started')
)
SELECT
    *,
    EXISTS (
        FROM audit_history WHERE evnt_id = stuck.evnt_id AND stat = 'Process Finished'
    ) AS finished_elsewhere
FROM stuck
