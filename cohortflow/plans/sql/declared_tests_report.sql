WITH lender_mart AS (SELECT lender, cohort_month, count(*) AS size FROM cohort GROUP BY ALL),
month_mart AS (SELECT cohort_month, count(*) AS size FROM cohort GROUP BY ALL),
tested (table_name, column_name, checks, cells) AS (
    SELECT 'stg_mortgages', 'mortgage_id', ['unique', 'not_null'], list(mortgage_id::VARCHAR) FROM book
    UNION ALL SELECT 'stg_mortgages', 'mortgage_state', ['accepted_values'], list(mortgage_state) FROM book
    UNION ALL SELECT 'stg_applicants', 'applicant_id', ['unique', 'not_null'], list(applicant_id::VARCHAR) FROM bridge
    UNION ALL SELECT 'stg_applicants', 'mortgage_id', ['not_null', 'relationships'], list(mortgage_id::VARCHAR)
              FROM bridge
    UNION ALL SELECT 'stg_applicants', 'consumer_id', ['not_null'], list(consumer_id::VARCHAR) FROM bridge
    UNION ALL SELECT 'stg_events', 'event_id', ['unique', 'not_null'], list(event_id::VARCHAR) FROM event_rows
    UNION ALL SELECT 'stg_events', 'event_alias', ['not_null'], list(event_alias) FROM event_rows
    UNION ALL SELECT 'mart_cohort_engagement', 'lender', ['not_null'], list(lender) FROM lender_mart
    UNION ALL SELECT 'mart_cohort_engagement', 'cohort_month', ['not_null'], list(cohort_month::VARCHAR)
              FROM lender_mart
    UNION ALL SELECT 'mart_cohort_engagement', 'total_mortgages', ['not_null'], list(size::VARCHAR) FROM lender_mart
    UNION ALL SELECT 'mart_cohort_summary', 'cohort_month', ['unique', 'not_null'], list(cohort_month::VARCHAR)
              FROM month_mart
    UNION ALL SELECT 'mart_cohort_summary', 'total_mortgages', ['not_null'], list(size::VARCHAR) FROM month_mart
    UNION ALL SELECT 'mart_mortgage_detail', 'mortgage_id', ['unique', 'not_null'], list(mortgage_id::VARCHAR)
              FROM cohort
    UNION ALL SELECT 'mart_mortgage_detail', 'lender', ['not_null'], list(lender) FROM cohort
    UNION ALL SELECT 'mart_mortgage_detail', 'cohort_month', ['not_null'], list(cohort_month::VARCHAR) FROM cohort
    UNION ALL SELECT 'mart_mortgage_detail', 'mortgage_state', ['accepted_values'], list(mortgage_state) FROM cohort
),
tallies AS (
    SELECT table_name, column_name, cell, count(*) AS copies
    FROM (SELECT table_name, column_name, unnest(cells) AS cell FROM tested) GROUP BY ALL
),
results AS (
    SELECT table_name, column_name, check_name,
           coalesce(sum(CASE check_name
               WHEN 'unique' THEN (cell IS NOT NULL AND copies > 1)::INT
               WHEN 'not_null' THEN if(cell IS NULL, copies, 0)
               WHEN 'accepted_values' THEN (cell NOT IN ('open', 'switched', 'redeemed'))::INT
               ELSE if(cell IS NOT NULL AND cell NOT IN (SELECT mortgage_id::VARCHAR FROM book), copies, 0)
           END), 0)::BIGINT AS failures
    FROM (SELECT table_name, column_name, unnest(checks) AS check_name FROM tested)
    LEFT JOIN tallies USING (table_name, column_name)
    GROUP BY table_name, column_name, check_name
)
SELECT *, failures = 0 AS passed FROM results
