WITH usable AS (FROM book WHERE expiry_date IS NOT NULL AND mortgage_state IN ('open', 'switched', 'redeemed')),
observations AS (
    SELECT *, unnest(generate_series(DATE '2024-05-01', DATE '2026-05-01', INTERVAL 1 MONTH))::DATE AS observed,
           if(mortgage_state = 'open', NULL, date_trunc('month', coalesce(closed_date, expiry_date))::DATE) AS closing
    FROM usable
),
chances AS (
    SELECT date_diff('month', expiry_date, observed) AS since_expiry,
           count(*) FILTER (closing = observed AND mortgage_state = 'switched') / count(*) AS switching,
           count(*) FILTER (closing = observed AND mortgage_state = 'redeemed') / count(*) AS redeeming
    FROM observations WHERE closing IS NULL OR observed <= closing GROUP BY ALL
),
coming AS (
    SELECT *, unnest(generate_series(DATE '2026-07-01', DATE '2028-06-01', INTERVAL 1 MONTH))::DATE AS forecast_month
    FROM usable WHERE mortgage_state = 'open'
),
faced AS (
    SELECT lender, forecast_month, coalesce(switching, 0) AS switches, coalesce(redeeming, 0) AS redeems,
           coalesce(product(1 - switches - redeems) OVER (
               PARTITION BY mortgage_id ORDER BY forecast_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 1) AS still_open
    FROM coming LEFT JOIN chances ON since_expiry = date_diff('month', expiry_date, forecast_month)
)
SELECT lender, forecast_month, sum(still_open * switches) AS expected_switches,
       sum(still_open * redeems) AS expected_redemptions, sum(still_open * (1 - switches - redeems)) AS expected_open
FROM faced
GROUP BY ALL
