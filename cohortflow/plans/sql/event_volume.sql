SELECT event_alias, count(*) AS event_count,
       (row_number() OVER (ORDER BY min(stage_number) NULLS LAST, min(event_id)))::INT AS sort_position
FROM event_rows WHERE event_alias IS NOT NULL GROUP BY event_alias
