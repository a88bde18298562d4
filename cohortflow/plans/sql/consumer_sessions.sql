WITH marked AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY consumer_id ORDER BY event_time) + INTERVAL 30 MINUTE
               AS opens
    FROM event_log WHERE stage_number > 1 AND consumer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT consumer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (stage_number = 2) AS clicks,
       count(*) FILTER (stage_number = 3) AS logins,
       count(*) FILTER (stage_number = 4) AS content_reads,
       count(*) FILTER (stage_number = 5) AS reviews,
       count(*) FILTER (stage_number = 6) AS intents
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY consumer_id ORDER BY event_time) AS visit FROM marked)
GROUP BY consumer_id, visit
