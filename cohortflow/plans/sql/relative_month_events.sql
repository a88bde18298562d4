SELECT event_id, applicant_id, bridge.mortgage_id, consumer_id, event_alias, event_date, first_email_date,
       (date_diff('month', cohort_month, event_date) + 1)::INT AS months_since_start
FROM cohort JOIN bridge USING (mortgage_id) JOIN event_rows USING (consumer_id)
WHERE event_date >= cohort_month AND event_date < cohort_month + INTERVAL 3 MONTH
