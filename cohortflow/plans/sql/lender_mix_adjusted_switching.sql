SELECT lender, count(*) AS total_mortgages, count(*) FILTER (did_switch) AS observed_switches,
       sum(expectation) AS expected_switches, observed_switches / nullif(expected_switches, 0) AS observed_to_expected
FROM (SELECT *, avg(did_switch::INT) OVER (PARTITION BY mortgage_type, cohort_month) AS expectation FROM cohort)
GROUP BY lender
