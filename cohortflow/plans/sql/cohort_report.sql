WITH starts AS (
    SELECT mortgage_id, date_trunc('month', min(event_date))::DATE AS cohort_month
    FROM event_log WHERE lower(event_alias) = 'email_sent' AND event_date IS NOT NULL GROUP BY ALL
),
actions AS (
    SELECT mortgage_id, list(date_diff('month', cohort_month, event_date) + 1) AS active,
           bool_or(lower(event_alias) = 'intent') AS declared
    FROM starts JOIN held_events USING (mortgage_id)
    WHERE lower(event_alias) <> 'email_sent'
      AND event_date >= cohort_month AND event_date < cohort_month + INTERVAL 3 MONTH
    GROUP BY mortgage_id
)
SELECT lender, cohort_month, count(*) AS total_mortgages,
       round(1000 * count(*) FILTER (1 IN active) / count(*)) / 10 AS engagement_rate_m1,
       round(1000 * count(*) FILTER (2 IN active) / count(*)) / 10 AS engagement_rate_m2,
       round(1000 * count(*) FILTER (3 IN active) / count(*)) / 10 AS engagement_rate_m3,
       round(1000 * count(*) FILTER (len(active) > 0) / count(*)) / 10 AS engagement_rate_m1_to_m3,
       round(1000 * count(*) FILTER (declared) / count(*)) / 10 AS intent_rate,
       count(*) FILTER (mortgage_state = 'open') AS total_open,
       count(*) FILTER (mortgage_state = 'switched') AS total_switched,
       count(*) FILTER (mortgage_state = 'redeemed') AS total_redeemed,
       round(1000 * total_switched / count(*)) / 10 AS switch_rate,
       round(1000 * total_redeemed / count(*)) / 10 AS redemption_rate
FROM book JOIN starts USING (mortgage_id) LEFT JOIN actions USING (mortgage_id)
GROUP BY lender, cohort_month
