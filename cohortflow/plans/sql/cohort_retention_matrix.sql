WITH engaged_months AS (
    SELECT mortgage_id, list(month_number) AS numbers
    FROM numbered_events WHERE stage_number > 1 AND month_number >= 1 GROUP BY ALL
),
observed AS (
    SELECT cohort_month, numbers,
           unnest(generate_series(1, date_diff('month', cohort_month, DATE '2026-06-12') + 1))::INT AS month_number
    FROM cohort LEFT JOIN engaged_months USING (mortgage_id)
)
SELECT cohort_month, month_number, count(*) AS cohort_size,
       count(*) FILTER (month_number IN numbers) AS engaged,
       count(*) FILTER (list_min(numbers) <= month_number) AS engaged_so_far,
       round(1000 * engaged / count(*)) / 10 AS engagement_rate
FROM observed
GROUP BY cohort_month, month_number
