SELECT lender, cohort_month, count(*) AS total_mortgages,
       round(1000 * count(*) FILTER (1 IN active) / count(*)) / 10 AS engagement_rate_m1,
       round(1000 * count(*) FILTER (2 IN active) / count(*)) / 10 AS engagement_rate_m2,
       round(1000 * count(*) FILTER (3 IN active) / count(*)) / 10 AS engagement_rate_m3,
       round(1000 * count(*) FILTER (len(active) > 0) / count(*)) / 10 AS engagement_rate_m1_to_m3,
       count(*) FILTER (2 IN seen) AS mortgages_clicked,
       count(*) FILTER (3 IN seen) AS mortgages_logged_in,
       count(*) FILTER (4 IN seen) AS mortgages_subtopic_read,
       count(*) FILTER (5 IN seen) AS mortgages_start_review,
       count(*) FILTER (6 IN seen) AS mortgages_intent,
       round(1000 * mortgages_intent / count(*)) / 10 AS intent_rate,
       count(*) FILTER (mortgage_state = 'switched') AS total_switched,
       count(*) FILTER (mortgage_state = 'redeemed') AS total_redeemed,
       count(*) FILTER (mortgage_state = 'open') AS total_open,
       round(1000 * total_switched / count(*)) / 10 AS switch_rate,
       round(1000 * total_redeemed / count(*)) / 10 AS redemption_rate
FROM cohort
GROUP BY lender, cohort_month
