WITH certain AS (
    SELECT DISTINCT mortgage_id, true AS is_certain FROM numbered_events
    WHERE stage_number > 1 AND month_number BETWEEN 1 AND 3
      AND consumer_id IN (SELECT consumer_id FROM pairs GROUP BY ALL HAVING count(*) = 1)
)
SELECT lender, count(*) AS total_mortgages,
       count(*) FILTER (len(active) > 0) AS engaged_any, count(is_certain) AS engaged_certain,
       100 * engaged_any / count(*) AS rate_high, 100 * engaged_certain / count(*) AS rate_low
FROM cohort LEFT JOIN certain USING (mortgage_id)
GROUP BY lender
