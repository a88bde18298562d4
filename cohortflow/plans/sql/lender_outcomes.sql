SELECT if(grouping(book.lender) = 1, 'Total', book.lender) AS lender, grouping(book.lender) = 1 AS is_total,
       count(*) AS total_mortgages,
       count(*) FILTER (mortgage_state = 'open') AS total_open,
       count(*) FILTER (mortgage_state = 'switched') AS total_switched,
       count(*) FILTER (mortgage_state = 'redeemed') AS total_redeemed,
       round(1000 * total_open / nullif(count(*), 0)) / 10 AS open_rate,
       round(1000 * total_switched / nullif(count(*), 0)) / 10 AS switch_rate,
       round(1000 * total_redeemed / nullif(count(*), 0)) / 10 AS redemption_rate
FROM book
WHERE mortgage_id IN (
    SELECT mortgage_id FROM event_log WHERE lower(event_alias) = 'email_sent' AND event_date IS NOT NULL
)
GROUP BY ROLLUP (book.lender)
