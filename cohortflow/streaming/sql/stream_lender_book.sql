SELECT firm_alias AS lender, count(*) AS total_mortgages,
       count(*) FILTER (mortgage_state = 'open') AS total_open,
       count(*) FILTER (mortgage_state = 'switched') AS total_switched,
       count(*) FILTER (mortgage_state = 'redeemed') AS total_redeemed
FROM latest_mortgages
GROUP BY ALL
