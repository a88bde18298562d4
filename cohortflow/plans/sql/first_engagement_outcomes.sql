SELECT number::INT AS first_engaged_month, count(mortgage_id) AS mortgage_count,
       100 * sum(ever_intent::INT) / count(*) AS intent_rate,
       100 * sum(did_switch::INT) / count(*) AS switch_rate
FROM range(4) AS numbers (number) LEFT JOIN cohort ON number = coalesce(list_min(early), 0)
GROUP BY ALL
