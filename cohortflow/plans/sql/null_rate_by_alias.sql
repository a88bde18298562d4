SELECT event_alias, count(*) - count(mortgage_id) AS null_count, count(*) AS event_count,
       100 * null_count / count(*) AS null_pct
FROM event_rows WHERE event_alias IS NOT NULL GROUP BY event_alias
