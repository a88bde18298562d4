SELECT mortgage_id, cohort_month,
       (1 IN active)::INT AS engaged_month_1,
       (2 IN active)::INT AS engaged_month_2,
       (3 IN active)::INT AS engaged_month_3,
       coalesce(list_max(seen), 1) AS funnel_stage_reached
FROM cohort
