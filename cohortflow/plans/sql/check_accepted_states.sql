SELECT mortgage_state, count(*) AS mortgage_count
FROM book WHERE mortgage_state NOT IN ('open', 'switched', 'redeemed') GROUP BY ALL
