SELECT *, count(*) AS occurrences
FROM (
    SELECT 'mortgages' AS table_name, 'mortgage_id' AS column_name, mortgage_id AS row_id
    FROM book WHERE mortgage_id IS NULL
    UNION ALL SELECT 'applicants', 'applicant_id', applicant_id FROM bridge WHERE applicant_id IS NULL
    UNION ALL SELECT 'applicants', 'applicant_mortgage_id', applicant_id FROM bridge WHERE mortgage_id IS NULL
    UNION ALL SELECT 'applicants', 'applicant_consumer_id', applicant_id FROM bridge WHERE consumer_id IS NULL
    UNION ALL SELECT 'consumer_events', 'event_id', event_id FROM event_rows WHERE event_id IS NULL
    UNION ALL SELECT 'consumer_events', 'event_alias', event_id FROM event_rows WHERE event_alias IS NULL
)
GROUP BY ALL
