WITH latest AS (
    FROM held_events WHERE stage_number = 6 AND event_date <= DATE '2026-06-12'
    QUALIFY row_number() OVER (PARTITION BY mortgage_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT mortgage_id, lender, consumer_id, event_time AS last_intent_time,
       (DATE '2026-06-12' - event_date)::INT AS days_since_intent,
       (expiry_date - DATE '2026-06-12')::INT AS days_to_expiry,
       row_number() OVER (PARTITION BY lender ORDER BY event_time DESC, mortgage_id) AS queue_position
FROM book JOIN latest USING (mortgage_id)
WHERE mortgage_state = 'open'
