SELECT 'Month ' || number AS month_label, if(acted, 'Engaged', 'Not engaged') AS engaged,
       count(mortgage_id) AS mortgage_count,
       100 * sum(ever_intent::INT) / count(*) AS intent_rate,
       100 * sum(did_switch::INT) / count(*) AS switch_rate
FROM (SELECT number, unnest([true, false]) AS acted FROM range(1, 4) AS numbers (number))
LEFT JOIN (
    SELECT *, unnest([1, 2, 3]) AS number, unnest([1 IN early, 2 IN early, 3 IN early]) AS acted FROM cohort
) USING (number, acted)
GROUP BY ALL
