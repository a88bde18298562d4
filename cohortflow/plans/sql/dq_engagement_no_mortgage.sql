SELECT event_alias, count(*) AS event_count, (sum(count(*)) OVER ())::BIGINT AS total_events,
       100 * count(*) / (SELECT count(*) FROM consumer_events) AS pct_of_all_events
FROM event_rows WHERE stage_number > 1 AND mortgage_id IS NULL GROUP BY event_alias
