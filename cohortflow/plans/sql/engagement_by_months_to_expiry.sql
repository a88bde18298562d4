SELECT date_diff('month', cohort_month, expiry_date)::INT AS months_to_expiry, count(*) AS mortgage_count,
       100 * sum((len(active) > 0)::INT) / count(*) AS engagement_rate,
       100 * sum((6 IN seen)::INT) / count(*) AS intent_rate,
       100 * sum(did_switch::INT) / count(*) AS switch_rate
FROM cohort
GROUP BY ALL
