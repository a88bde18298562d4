SELECT *, count(*) AS occurrences
FROM (
    SELECT 'mortgages' AS table_name, 'mortgage_id' AS column_name, mortgage_id AS key_value FROM mortgages
    UNION ALL SELECT 'applicants', 'applicant_id', applicant_id FROM applicants
    UNION ALL SELECT 'consumer_events', 'event_id', event_id FROM consumer_events
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
