SELECT table_name, row_id, mortgage_id, count(*) AS occurrences
FROM (
    SELECT 'applicants' AS table_name, applicant_id AS row_id, mortgage_id FROM bridge
    UNION ALL SELECT 'consumer_events', event_id, mortgage_id FROM event_rows
) ANTI JOIN book USING (mortgage_id)
WHERE mortgage_id IS NOT NULL
GROUP BY ALL
