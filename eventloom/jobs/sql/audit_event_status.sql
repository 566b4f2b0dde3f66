SELECT
    evnt_id,
    count(*) FILTER (stat = 'Process Started') AS n_starts,
    count(*) FILTER (stat = 'Process Rejected') AS n_rejects,
    count(*) FILTER (stat = 'Process Finished') AS n_finishes,
    min(audit_ts) AS first_ts,
    max(audit_ts) AS last_ts,
    first(stat ORDER BY audit_ts DESC, stat) AS last_stat,
    coalesce(
        min(audit_ts) FILTER (stat = 'Process Rejected')
            < min(audit_ts) FILTER (stat = 'Process Finished'),
        false
    ) AS recovered
FROM (SELECT DISTINCT * FROM audit_history)
WHERE evnt_id <> '-99'
GROUP BY evnt_id
