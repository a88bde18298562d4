SELECT count(days_to_intent) AS mortgage_count, quantile_cont(days_to_intent::DOUBLE, 0.5) AS median_days,
       quantile_cont(days_to_intent::DOUBLE, 0.9) AS p90_days
FROM cohort
