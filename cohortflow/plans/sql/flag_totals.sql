SELECT 'reached_' || stage AS flag, (SELECT count(*) FROM cohort WHERE stage_number IN seen) AS total
FROM stages WHERE stage_number > 1
UNION ALL
SELECT 'engaged_m' || number, (SELECT count(*) FROM cohort WHERE number IN early) FROM range(1, 4) AS numbers (number)
