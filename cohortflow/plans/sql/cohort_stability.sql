SELECT cohort_month, strftime(cohort_month, '%b %Y') AS cohort_label, count(*) AS mortgage_count,
       100 * sum(ever_intent::INT) / count(*) AS intent_rate,
       100 * sum(did_switch::INT) / count(*) AS switch_rate,
       100 * sum((2 IN seen)::INT) / count(*) AS click_rate
FROM cohort GROUP BY cohort_month HAVING count(*) >= 10
