WITH counted AS (
    SELECT date_trunc('month', event_date)::DATE AS own_month, event_alias, count(*) AS events FROM event_rows
    WHERE event_date IS NOT NULL AND event_alias IS NOT NULL GROUP BY ALL
)
SELECT event_month, event_alias, max(if(own_month = event_month, events, 0)) AS event_count
FROM (SELECT *, unnest((SELECT list(DISTINCT own_month) FROM counted)) AS event_month FROM counted)
GROUP BY ALL
