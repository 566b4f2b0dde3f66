WITH active AS (
    SELECT
        entry_no,
        upper(nullif(trim(domain_name, ' '), '')) AS domain_nm,
        nullif(trim(exception_type, ' '), '') AS exception_type,
        nullif(trim(exception_code, ' '), '') AS exception_code,
        nullif(trim(exception_msg, ' '), '') AS exception_msg
    FROM event_exception
    WHERE is_active = 'Y'
)
SELECT
    * EXCLUDE (entry_no),
    concat(exception_code, '~', exception_msg) AS code_text,
    count(*) OVER entries AS n_entries
FROM active
WHERE domain_nm IS NOT NULL AND exception_type IS NOT NULL
WINDOW entries AS (PARTITION BY domain_nm, exception_type)
QUALIFY entry_no = max(entry_no) OVER entries
