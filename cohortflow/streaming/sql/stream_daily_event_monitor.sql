SELECT event_date,
       CASE WHEN stage_number = 1 THEN 'communication' WHEN stage_number > 1 THEN 'engagement' ELSE 'unknown' END
           AS event_category,
       count(*) AS event_count, count(*) FILTER (raw_alias LIKE '%-%') AS hyphenated,
       count(*) - count(consumer_id) AS no_consumer, count(*) - count(mortgage_id) AS no_mortgage
FROM event_rows
GROUP BY ALL
