SELECT mortgage_id, lender, mortgage_type, mortgage_state, expiry_date, closed_date,
       year(expiry_date)::INT AS expiry_year, consumer_id, first_email_date, first_intent_date,
       (2 IN seen)::INT AS reached_email_clicked,
       (3 IN seen)::INT AS reached_logged_in,
       (4 IN seen)::INT AS reached_subtopic_read,
       (5 IN seen)::INT AS reached_start_review,
       (6 IN seen)::INT AS reached_intent,
       ever_intent::INT AS had_intent, did_switch::INT AS is_switched,
       was_emailed::INT AS in_cohort, was_emailed::INT AS reached_email_sent,
       stage_number AS funnel_stage_reached, stage_label AS funnel_stage_label, days_to_intent, days_to_close,
       if(mortgage_state = 'open' AND expiry_date <= DATE '2026-06-12', 1, 0) AS open_post_expiry,
       if(mortgage_state = 'open' AND expiry_date > DATE '2026-06-12', 1, 0) AS open_pre_expiry
FROM whole_book
LEFT JOIN primary_holders USING (mortgage_id)
JOIN stages ON stage_number = coalesce(list_max(seen), was_emailed::INT)
