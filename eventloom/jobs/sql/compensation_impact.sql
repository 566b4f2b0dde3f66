WITH RECURSIVE failed AS (
    SELECT DISTINCT evnt_id AS bn_event_id, domain_nm
    FROM audit_history
    ANTI JOIN (FROM audit_history WHERE stat = 'Process Finished') USING (evnt_id)
    WHERE starts_with(rslt, 'Not Finished - Kafka Server down')
),
loaded (table_name, row_key, bn_event_id, domain_nm, parent_table, parent_key) AS (
    SELECT 'fund_master', ub_fd_id, bn_event_id, 'FUND', 'party_master', mgr_party_id
    FROM fund_master
    UNION ALL
    SELECT 'share_class', class_id, bn_event_id, 'FUND', 'fund_master', ub_fd_id
    FROM share_class
    UNION ALL
    SELECT 'party_master', party_id, bn_event_id, 'PARTY', 'party_master', parent_party_id
    FROM party_master
),
-- A row has one parent, so the only way back into a cycle is through a deleted row.
reached (table_name, row_key, distance) AS (
    SELECT table_name, row_key, 0
    FROM loaded
    SEMI JOIN failed USING (bn_event_id, domain_nm)
    UNION ALL
    SELECT kept.table_name, kept.row_key, distance + 1
    FROM (FROM loaded ANTI JOIN failed USING (bn_event_id, domain_nm)) AS kept
    JOIN reached ON reached.table_name = parent_table AND reached.row_key = parent_key
)
SELECT * FROM reached
