SELECT *, 100 * affected / nullif(population, 0) AS affected_pct
FROM (
    SELECT 'open_with_closed_date' AS issue, count(closed_date) FILTER (mortgage_state = 'open') AS affected,
           count(*) AS population FROM book
    UNION ALL SELECT 'no_applicant', (SELECT count(*) FROM book ANTI JOIN bridge USING (mortgage_id)), count(*)
              FROM book
    UNION ALL SELECT 'closed_before_expiry', count(*) FILTER (closed_date < expiry_date), count(*) FROM book
    UNION ALL SELECT 'engagement_no_mortgage', count(*) FILTER (stage_number > 1 AND mortgage_id IS NULL), count(*)
              FROM event_rows
    UNION ALL SELECT 'hyphenated_alias', count(*) FILTER (raw_alias <> event_alias), count(*) FROM event_rows
    UNION ALL SELECT 'multi_mortgage_consumer', count(*) FILTER (held > 1), count(*)
              FROM (SELECT count(DISTINCT mortgage_id) AS held FROM bridge
                    WHERE consumer_id IS NOT NULL GROUP BY consumer_id)
)
