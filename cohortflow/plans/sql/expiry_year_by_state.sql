WITH dated AS (
    SELECT year(expiry_date)::INT AS own_year, mortgage_state FROM book
    WHERE expiry_date IS NOT NULL AND mortgage_state IS NOT NULL
)
SELECT expiry_year, mortgage_state, count(*) FILTER (own_year = expiry_year) AS mortgage_count
FROM (SELECT *, unnest((SELECT list(DISTINCT own_year) FROM dated)) AS expiry_year FROM dated)
GROUP BY ALL
