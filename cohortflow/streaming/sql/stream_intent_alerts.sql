SELECT event_id, mortgage_id, consumer_id, lender, event_time AS intent_time,
       (expiry_date - event_date)::INT AS days_to_expiry
FROM held_events JOIN book USING (mortgage_id)
WHERE raw_alias = 'intent' AND mortgage_state = 'open'
