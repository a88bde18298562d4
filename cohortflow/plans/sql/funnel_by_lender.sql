SELECT lender, stage_number, stage, count(*) FILTER (stage_number = 1 OR stage_number IN seen) AS mortgage_count,
       100 * mortgage_count / count(*) AS pct_of_lender
FROM (SELECT lender, seen, unnest([1, 2, 3, 4, 5, 6]) AS stage_number FROM cohort WHERE lender IS NOT NULL)
JOIN stages USING (stage_number)
GROUP BY lender, stage_number, stage
