SELECT direction, degree, count(*) AS id_count
FROM (
    SELECT 'mortgages_per_consumer' AS direction, count(DISTINCT mortgage_id) AS degree
    FROM bridge WHERE consumer_id IS NOT NULL GROUP BY consumer_id
    UNION ALL
    SELECT 'consumers_per_mortgage', count(DISTINCT consumer_id)
    FROM bridge WHERE mortgage_id IS NOT NULL GROUP BY mortgage_id
)
GROUP BY ALL
