SELECT metric, 'Month ' || number AS month_label,
       100 * sum(outcome::INT) FILTER (number NOT IN early) / count(*) FILTER (number NOT IN early) AS not_engaged,
       100 * sum(outcome::INT) FILTER (number IN early) / count(*) FILTER (number IN early) AS engaged
FROM (SELECT number, unnest(['intent_rate', 'switch_rate']) AS metric FROM range(1, 4) AS numbers (number))
LEFT JOIN (
    SELECT early, unnest(['intent_rate', 'switch_rate']) AS metric, unnest([ever_intent, did_switch]) AS outcome
    FROM cohort
) USING (metric)
GROUP BY metric, number
