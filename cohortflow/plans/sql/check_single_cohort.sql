WITH later AS (
    SELECT event_mortgage_id AS mortgage_id, date_trunc('month', min(event_created_date))::DATE AS later_month
    FROM event_updates WHERE event_alias IN ('email_sent', 'email-sent') GROUP BY ALL
)
SELECT mortgage_id, 2::BIGINT AS cohort_count,
       least(cohort_month, later_month) AS earliest_cohort, greatest(cohort_month, later_month) AS latest_cohort
FROM cohort JOIN later USING (mortgage_id)
WHERE cohort_month <> later_month
