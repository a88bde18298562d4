SELECT grouping(lender, mortgage_type, cohort_month)::INT AS rollup_level, lender, mortgage_type, cohort_month,
       count(*) AS total_mortgages,
       count(*) FILTER (len(active) > 0) AS engaged,
       count(*) FILTER (6 IN seen) AS with_intent,
       count(*) FILTER (did_switch) AS total_switched,
       count(*) FILTER (mortgage_state = 'redeemed') AS total_redeemed
FROM cohort
GROUP BY CUBE (lender, mortgage_type, cohort_month)
HAVING count(*) > 0
