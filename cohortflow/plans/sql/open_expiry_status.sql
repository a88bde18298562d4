SELECT if(expiry_date <= DATE '2026-06-12', 'post-expiry (SVR rollover)', 'pre-expiry (outcome pending)')
           AS expiry_status,
       count(*) AS mortgage_count, 100 * count(*) / sum(count(*)) OVER () AS pct_of_open
FROM book WHERE mortgage_state = 'open' GROUP BY expiry_status
