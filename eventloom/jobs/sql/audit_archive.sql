WITH placed AS (
    SELECT *, audit_ts < TIMESTAMP '2024-03-01 00:00:00' AS is_old,
        CASE WHEN regexp_full_match(partition_nm, '[0-9]{1,9}')
                AND regexp_full_match(offset_nm, '[0-9]{1,18}')
            THEN [try_cast(partition_nm AS BIGINT), try_cast(offset_nm AS BIGINT)]
        END AS place
    FROM audit_history
),
judged AS (
    SELECT *, CASE WHEN place IS NULL THEN is_old
        ELSE bool_and(is_old) OVER same AND bool_or(stat <> 'Process Started') OVER same
    END AS moves
    FROM placed
    WINDOW same AS (PARTITION BY place)
)
SELECT
    coalesce(evnt_id, '-99') AS evnt_id,
    count(*) FILTER (NOT moves) AS n_live,
    count(*) FILTER (moves) AS n_archived,
    min(audit_ts) FILTER (stat = 'Process Finished' AND judged.evnt_id IS NOT NULL) AS finished_at
FROM judged
GROUP BY 1
