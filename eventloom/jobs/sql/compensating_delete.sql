WITH failed AS (
    SELECT DISTINCT evnt_id AS bn_event_id, domain_nm
    FROM audit_history
    ANTI JOIN (FROM audit_history WHERE stat = 'Process Finished') USING (evnt_id)
    WHERE starts_with(rslt, 'Not Finished - Kafka Server down')
),
loaded (table_name, row_key, bn_event_id, domain_nm) AS (
    SELECT 'fund_master', ub_fd_id, bn_event_id, 'FUND' FROM fund_master
    UNION ALL SELECT 'share_class', class_id, bn_event_id, 'FUND' FROM share_class
    UNION ALL SELECT 'party_master', party_id, bn_event_id, 'PARTY' FROM party_master
)
SELECT table_name, row_key, loaded.bn_event_id, failed.bn_event_id IS NOT NULL AS deleted
FROM loaded
LEFT JOIN failed USING (bn_event_id, domain_nm)
