SELECT raw_alias, false AS is_total, count(*) AS event_count
FROM event_rows WHERE raw_alias LIKE '%-%' GROUP BY raw_alias
UNION ALL SELECT NULL, true, count(*) FROM event_rows WHERE raw_alias LIKE '%-%'
