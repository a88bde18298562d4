WITH reached AS (
    SELECT mortgage_id, max(stage_number) AS highest
    FROM kept_first_emails
    JOIN pairs USING (mortgage_id)
    JOIN kept_events ON event_consumer_id = consumer_id
    JOIN stages ON stage = replace(event_alias, '-', '_')
    WHERE date_diff('month', sent_on, event_created_date::DATE) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT firm_alias AS lender, date_trunc('month', sent_on)::DATE AS cohort_month, count(*) AS total_mortgages,
       round(1000 * count(*) FILTER (highest > 1) / count(*)) / 10 AS engagement_rate_m1_to_m3,
       round(1000 * count(*) FILTER (highest = 6) / count(*)) / 10 AS intent_rate,
       round(1000 * count(*) FILTER (mortgage_state = 'switched') / count(*)) / 10 AS switch_rate
FROM latest_mortgages JOIN kept_first_emails USING (mortgage_id) LEFT JOIN reached USING (mortgage_id)
GROUP BY ALL
