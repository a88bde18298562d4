WITH versions (number) AS (VALUES (0), (1), (2), (3)),
books AS (
    SELECT * FROM versions JOIN mortgages ON number = 0
    UNION ALL BY NAME SELECT * FROM versions JOIN latest_mortgages ON number > 0
),
links AS (
    SELECT * FROM versions JOIN applicants ON number < 2
    UNION ALL BY NAME SELECT * FROM versions JOIN standing_applicants ON number >= 2
),
logs AS (SELECT * FROM versions JOIN kept_events ON number = 3 OR extract_date IS NULL),
starts AS (
    SELECT number, event_mortgage_id AS mortgage_id, date_trunc('month', min(event_created_date))::DATE AS cohort_month
    FROM logs WHERE event_alias IN ('email_sent', 'email-sent') AND event_created_date IS NOT NULL GROUP BY ALL
),
keen AS (
    SELECT DISTINCT starts.number, mortgage_id, true AS had_intent
    FROM starts
    JOIN links ON links.number = starts.number AND applicant_mortgage_id = mortgage_id
    JOIN logs ON logs.number = starts.number AND event_consumer_id = applicant_consumer_id
    WHERE event_alias = 'intent' AND date_diff('month', cohort_month, event_created_date::DATE) BETWEEN 0 AND 2
),
counted AS (
    SELECT firm_alias AS lender, cohort_month, number, unnest(['total', 'switched', 'redeemed', 'intent']) AS measure,
           unnest([true, mortgage_state = 'switched', mortgage_state = 'redeemed', had_intent]) AS counts
    FROM books JOIN starts USING (number, mortgage_id) LEFT JOIN keen USING (number, mortgage_id)
)
SELECT lender, cohort_month, measure, v0 AS reported, v1 - v0 AS from_mortgages, v2 - v1 AS from_holders,
       v3 - v2 AS from_events, v3 AS restated
FROM (
    SELECT lender, cohort_month, measure,
           count(*) FILTER (counts AND number = 0) AS v0, count(*) FILTER (counts AND number = 1) AS v1,
           count(*) FILTER (counts AND number = 2) AS v2, count(*) FILTER (counts AND number = 3) AS v3
    FROM counted GROUP BY ALL
)
