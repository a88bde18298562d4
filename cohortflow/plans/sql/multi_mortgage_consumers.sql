SELECT count(*) FILTER (held > 1) AS affected, count(*) AS population,
       100 * sum((held > 1)::INT) / count(*) AS affected_pct
FROM (SELECT count(DISTINCT mortgage_id) AS held FROM bridge WHERE consumer_id IS NOT NULL GROUP BY consumer_id)
