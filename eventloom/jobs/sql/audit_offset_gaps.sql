WITH positioned AS (
    SELECT
        *,
        CAST(partition_nm AS INTEGER) AS msg_partition,
        CAST(offset_nm AS BIGINT) AS msg_offset
    FROM audit_history
    WHERE regexp_full_match(partition_nm, '[0-9]{1,9}')
        AND regexp_full_match(offset_nm, '[0-9]{1,18}')
),
neighbours AS (
    SELECT
        msg_partition,
        msg_offset,
        lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS previous
    FROM positioned
)
SELECT
    msg_partition,
    previous + 1 AS gap_start,
    msg_offset - 1 AS gap_end,
    msg_offset - previous - 1 AS n_missing
FROM neighbours
WHERE msg_offset - previous > 1
