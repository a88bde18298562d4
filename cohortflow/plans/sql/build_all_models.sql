SELECT 'stg_mortgages' AS relation_name, 'staging' AS layer, count(*) AS row_count FROM book
UNION ALL SELECT 'stg_applicants', 'staging', count(*) FROM bridge
UNION ALL SELECT 'stg_events', 'staging', count(*) FROM event_rows
UNION ALL SELECT 'int_mortgage_cohorts', 'intermediate', count(*) FROM book
UNION ALL SELECT 'int_engagement_spine', 'intermediate', count(*) FROM cohort
UNION ALL SELECT 'int_engagement_funnel', 'intermediate', count(*) FROM cohort
UNION ALL SELECT 'mart_mortgage_detail', 'marts', count(*) FROM cohort
UNION ALL SELECT 'mart_cohort_summary', 'marts', count(DISTINCT cohort_month) FROM cohort
UNION ALL SELECT 'mart_cohort_engagement', 'marts', count(*) FROM (SELECT DISTINCT lender, cohort_month FROM cohort)
