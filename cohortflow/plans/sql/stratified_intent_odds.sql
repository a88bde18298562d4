SELECT count(*) AS strata, coalesce(sum(n), 0)::BIGINT AS mortgage_count,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM (
    SELECT count(*) AS n,
           count(*) FILTER (ever_intent AND did_switch) AS a, count(*) FILTER (ever_intent AND NOT did_switch) AS b,
           count(*) FILTER (NOT ever_intent AND did_switch) AS c, n - a - b - c AS d
    FROM cohort GROUP BY lender, cohort_month
)
