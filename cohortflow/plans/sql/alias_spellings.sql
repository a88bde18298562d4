SELECT raw_alias, event_alias, lower(event_alias) AS report_alias, count(*) AS event_count
FROM event_rows WHERE raw_alias IS NOT NULL GROUP BY ALL
