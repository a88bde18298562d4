WITH actions AS (
    SELECT applicant_mortgage_id AS mortgage_id, stage_number, event_date
    FROM standing_applicants JOIN event_log ON consumer_id = applicant_consumer_id
    WHERE event_date IS NOT NULL
),
numbered AS (
    SELECT *, date_diff('month', cohort_month, event_date) + 1 AS month_number, month_number BETWEEN 1 AND 3 AS timely
    FROM cohort LEFT JOIN actions USING (mortgage_id)
)
SELECT mortgage_id, cohort_month,
       (count(*) FILTER (stage_number > 1 AND month_number = 1) > 0)::INT AS engaged_month_1,
       (count(*) FILTER (stage_number > 1 AND month_number = 2) > 0)::INT AS engaged_month_2,
       (count(*) FILTER (stage_number > 1 AND month_number = 3) > 0)::INT AS engaged_month_3,
       (count(*) FILTER (stage_number > 1 AND timely) > 0)::INT AS engaged_m1_to_m3,
       (count(*) FILTER (stage_number = 6 AND timely) > 0)::INT AS had_intent,
       coalesce(max(stage_number) FILTER (timely), 0) AS funnel_stage_reached,
       (min(event_date - first_email_date) FILTER (stage_number = 6))::INT AS days_to_intent
FROM numbered
GROUP BY mortgage_id, cohort_month
