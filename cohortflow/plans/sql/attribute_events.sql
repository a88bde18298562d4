SELECT event_id, applicant_id, bridge.mortgage_id, consumer_id, event_alias, event_date
FROM event_rows JOIN bridge USING (consumer_id)
WHERE bridge.mortgage_id IS NOT NULL
