SELECT mortgage_id, event_id, consumer_id, event_alias, event_date, first_email_date, -day_number::INT AS days_early
FROM numbered_events SEMI JOIN book USING (mortgage_id)
WHERE stage_number > 1 AND day_number < 0
