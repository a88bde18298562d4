SELECT column_name, column_value, count(*) AS mortgage_count,
       (rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC))::INT AS value_rank
FROM mortgages UNPIVOT (column_value FOR column_name IN (mortgage_state, mortgage_type, firm_alias))
GROUP BY column_name, column_value
