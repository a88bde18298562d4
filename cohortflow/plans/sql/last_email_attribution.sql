WITH emails AS (
    FROM event_log WHERE stage_number = 1 AND mortgage_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY event_id = max(event_id) OVER (PARTITION BY consumer_id, event_time)
),
actions AS (FROM event_log WHERE stage_number > 1 AND consumer_id IS NOT NULL AND event_time IS NOT NULL)
SELECT actions.event_id, actions.consumer_id, actions.event_alias, actions.event_time,
       emails.event_id AS email_event_id, emails.mortgage_id,
       (actions.event_date - emails.event_date)::INT AS days_since_email
FROM actions
ASOF LEFT JOIN emails ON actions.consumer_id = emails.consumer_id AND actions.event_time >= emails.event_time
