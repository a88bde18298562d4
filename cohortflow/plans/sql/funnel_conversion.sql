WITH counted AS (
    SELECT *, (SELECT count(*) FROM cohort WHERE stage_number = 1 OR stage_number IN seen) AS mortgage_count
    FROM stages WHERE stage_number > 0
)
SELECT * EXCLUDE (previous), 100 * mortgage_count / (SELECT nullif(count(*), 0) FROM cohort) AS pct_of_total,
       100 * (mortgage_count - previous) / nullif(previous, 0) AS stage_to_stage,
       if(previous = 0, 0, 100 * (previous - mortgage_count) / previous) AS drop_pct
FROM (SELECT *, lag(mortgage_count) OVER (ORDER BY stage_number) AS previous FROM counted)
