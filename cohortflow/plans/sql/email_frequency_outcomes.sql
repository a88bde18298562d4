WITH frequency AS (
    SELECT mortgage_id, count(DISTINCT event_date)::INT AS email_days
    FROM event_log JOIN first_emails USING (mortgage_id)
    WHERE stage_number = 1 AND event_date < cohort_month + INTERVAL 3 MONTH
    GROUP BY ALL
)
SELECT email_days, count(*) AS mortgage_count,
       100 * sum((len(active) > 0)::INT) / count(*) AS engagement_rate,
       100 * sum((6 IN seen)::INT) / count(*) AS intent_rate,
       100 * sum(did_switch::INT) / count(*) AS switch_rate
FROM cohort JOIN frequency USING (mortgage_id)
GROUP BY ALL
