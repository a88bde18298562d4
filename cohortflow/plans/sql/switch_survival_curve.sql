WITH ends AS (
    SELECT lender,
           (if(mortgage_state = 'open', DATE '2026-06-12', closed_date) - first_email_date)::INT AS follow_up_days,
           count(*) FILTER (did_switch) AS switched, count(*) FILTER (NOT did_switch) AS censored
    FROM cohort WHERE follow_up_days >= 0 GROUP BY ALL
)
SELECT lender, follow_up_days, at_risk::BIGINT AS at_risk, switched, censored,
       product(1 - switched / at_risk) OVER (PARTITION BY lender ORDER BY follow_up_days) AS survival
FROM (SELECT *, sum(switched + censored) OVER (PARTITION BY lender ORDER BY follow_up_days DESC) AS at_risk FROM ends)
