WITH emails AS (FROM event_log WHERE stage_number = 1 AND consumer_id IS NOT NULL AND event_time IS NOT NULL),
clicks AS (SELECT consumer_id AS clicker, event_time AS clicked FROM event_log WHERE stage_number = 2)
SELECT event_id AS email_event_id, consumer_id, mortgage_id, event_time AS sent_time, min(clicked) AS first_click_time,
       (epoch_us(min(clicked)) - epoch_us(event_time)) // 1000000 AS seconds_to_click
FROM emails
LEFT JOIN clicks ON clicker = consumer_id AND clicked >= event_time AND clicked < event_time + INTERVAL 672 HOUR
GROUP BY event_id, consumer_id, mortgage_id, event_time
