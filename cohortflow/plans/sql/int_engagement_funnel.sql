SELECT mortgage_id, lender, cohort_month, mortgage_state,
       (1 IN seen)::INT AS reached_email_sent,
       (2 IN seen)::INT AS reached_email_clicked,
       (3 IN seen)::INT AS reached_logged_in,
       (4 IN seen)::INT AS reached_subtopic_read,
       (5 IN seen)::INT AS reached_start_review,
       (6 IN seen)::INT AS reached_intent,
       stage_number AS funnel_stage_reached, stage AS funnel_stage_label
FROM cohort JOIN stages ON stage_number = coalesce(list_max(seen), 0)
