WITH loaded AS (
    SELECT 'fund_master' AS table_name, ub_fd_id AS row_key, bn_event_id FROM fund_master
    UNION ALL SELECT 'share_class', class_id, bn_event_id FROM share_class
    UNION ALL SELECT 'party_master', party_id, bn_event_id FROM party_master
)
SELECT
    table_name,
    row_key,
    bn_event_id,
    CASE
        WHEN bn_event_id IS NULL THEN 'NO_ID'
        WHEN count(stat) = 0 THEN 'UNAUDITED'
        WHEN bool_and(stat = 'Process Started') THEN 'OPEN'
        ELSE 'REJECTED'
    END AS finding,
    max(audit_ts) AS last_audit_ts
FROM loaded
LEFT JOIN audit_history ON evnt_id = bn_event_id
GROUP BY table_name, row_key, bn_event_id
HAVING count(*) FILTER (stat = 'Process Finished') = 0
