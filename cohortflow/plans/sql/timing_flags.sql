SELECT mortgage_id, (1 IN early)::INT AS engaged_m1, (2 IN early)::INT AS engaged_m2, (3 IN early)::INT AS engaged_m3
FROM cohort
