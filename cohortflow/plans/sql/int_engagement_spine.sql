SELECT mortgage_id, lender, cohort_month, mortgage_state, first_email_date,
       (1 IN active)::INT AS engaged_month_1,
       (2 IN active)::INT AS engaged_month_2,
       (3 IN active)::INT AS engaged_month_3,
       (6 IN seen)::INT AS had_intent,
       (len(active) > 0)::INT AS engaged_m1_to_m3
FROM cohort
