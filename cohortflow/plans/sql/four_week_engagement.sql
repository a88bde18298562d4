WITH periods AS (
    SELECT mortgage_id, list(day_number // 28 + 1) AS numbers
    FROM numbered_events WHERE stage_number > 1 AND day_number BETWEEN 0 AND 83 GROUP BY ALL
)
SELECT lender, cohort_month, count(*) AS total_mortgages,
       round(1000 * count(*) FILTER (1 IN numbers) / count(*)) / 10 AS rate_window_1,
       round(1000 * count(*) FILTER (2 IN numbers) / count(*)) / 10 AS rate_window_2,
       round(1000 * count(*) FILTER (3 IN numbers) / count(*)) / 10 AS rate_window_3,
       round(1000 * count(numbers) / count(*)) / 10 AS rate_any_window
FROM cohort LEFT JOIN periods USING (mortgage_id)
GROUP BY ALL
