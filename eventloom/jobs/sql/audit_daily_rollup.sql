-- The result texts of the audit table, by the outcome that each stands for.
WITH reasons (reason, result_text) AS (
    VALUES
        ('STARTED', 'In Progress'),
        ('PUBLISHED', 'Successfully Finished'),
        ('SUSPENSE', 'RI Validation Fail'),
        ('BAD_JSON', 'JSON event processing has been denied due to incorrect JSON format.'
            || 'Please check the Log file'),
        ('NO_EVENT_ID', 'JSON message can not process without EVENT ID-eventId TAG.'),
        ('NO_PAYLOAD_OR_DOMAIN',
         'JSON message can not proceess without PAYLOAD-payload and DOMAIN_NAME-domainName TAG.'),
        ('ETORECMISSING', 'eventType or eventClass Not found - '),
        ('DUP', 'Duplicate Event ID - '),
        ('EXCLUSION', 'Exclusion - Validation Fail'),
        ('OOFORDR', 'Out of Order - Validation Fail'),
        ('DB_INSERT_ERR', 'Data Insertion Fail. Please check the Log file'),
        ('KAFKA_ERR', 'Not Finished - Kafka Server down. Please check the Log file')
),
closings AS (
    SELECT
        strftime(audit_ts, '%Y-%m-%d') AS day_text,
        coalesce(domain_nm, 'DEFAULT-DOMAIN') AS domain_text,
        coalesce(reason, 'OTHER') AS reason_text,
        nullif(evnt_id, '-99') AS known_id,
        rec_pros
    FROM (SELECT DISTINCT * FROM audit_history WHERE stat <> 'Process Started')
    LEFT JOIN reasons ON starts_with(rslt, result_text)
)
SELECT
    CAST(bit_count(grouping(day_text, domain_text, reason_text)) AS INTEGER) AS rollup_level,
    coalesce(day_text, 'ALL') AS audit_day,
    coalesce(domain_text, 'ALL') AS domain_nm,
    coalesce(reason_text, 'ALL') AS reason,
    count(*) AS n_rows,
    count(DISTINCT known_id) AS n_event_ids,
    CAST(sum(rec_pros) AS BIGINT) AS rows_loaded
FROM closings
GROUP BY ROLLUP (day_text, domain_text, reason_text)
HAVING count(*) > 0
