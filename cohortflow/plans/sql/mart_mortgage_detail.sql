SELECT mortgage_id, lender, cohort_month, mortgage_state, expiry_date, closed_date, first_email_date,
       (1 IN active)::INT AS engaged_month_1,
       (2 IN active)::INT AS engaged_month_2,
       (3 IN active)::INT AS engaged_month_3,
       (len(active) > 0)::INT AS engaged_m1_to_m3,
       (6 IN seen)::INT AS had_intent,
       (2 IN seen)::INT AS reached_email_clicked,
       (3 IN seen)::INT AS reached_logged_in,
       (4 IN seen)::INT AS reached_subtopic_read,
       (5 IN seen)::INT AS reached_start_review,
       (6 IN seen)::INT AS reached_intent,
       stage AS funnel_stage_label, stage_number AS funnel_stage_reached, days_to_intent, days_to_close,
       ((days_to_intent <= days_to_close) IS TRUE)::INT AS intent_before_close
FROM cohort JOIN stages ON stage_number = coalesce(list_max(seen), 0)
