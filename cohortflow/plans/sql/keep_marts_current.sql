-- The full extract is dated 0001-01-01 here, so that it joins like any other.
WITH days AS (
    SELECT DATE '0001-01-01' AS published
    UNION SELECT extract_date FROM mortgage_updates
    UNION SELECT extract_date FROM applicant_updates
    UNION SELECT extract_date FROM event_updates
),
books AS (
    SELECT * FROM days
    JOIN (FROM mortgages UNION ALL BY NAME FROM mortgage_updates) ON coalesce(extract_date <= published, true)
    QUALIFY row_number() OVER (PARTITION BY published, mortgage_id ORDER BY extract_date DESC NULLS LAST) = 1
),
links AS (
    SELECT * FROM days
    JOIN (FROM applicants UNION ALL BY NAME FROM applicant_updates) ON coalesce(extract_date <= published, true)
    QUALIFY row_number() OVER (PARTITION BY published, applicant_id ORDER BY extract_date DESC NULLS LAST) = 1
        AND is_removed IS NOT TRUE
),
logs AS (SELECT * FROM days JOIN kept_events ON coalesce(extract_date <= published, true)),
starts AS (
    SELECT published, event_mortgage_id AS mortgage_id,
           date_trunc('month', min(event_created_date))::DATE AS cohort_month
    FROM logs WHERE event_alias IN ('email_sent', 'email-sent') AND event_created_date IS NOT NULL GROUP BY ALL
),
reached AS (
    SELECT starts.published, mortgage_id, bool_or(event_alias IN ('email_clicked', 'email-clicked')) AS clicked,
           bool_or(event_alias = 'intent') AS had_intent
    FROM starts
    JOIN links ON links.published = starts.published AND applicant_mortgage_id = mortgage_id
    JOIN logs ON logs.published = starts.published AND event_consumer_id = applicant_consumer_id
    WHERE date_diff('month', cohort_month, event_created_date::DATE) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT nullif(published, DATE '0001-01-01') AS extract_date,
       unnest(['mart_mortgage_detail', 'mart_cohort_engagement', 'mart_cohort_summary']) AS relation_name,
       cohort_month, unnest([count(*), count(DISTINCT [firm_alias]), 1]) AS row_count, count(*) AS total_mortgages,
       count(*) FILTER (clicked) AS mortgages_clicked, count(*) FILTER (had_intent) AS mortgages_intent,
       count(*) FILTER (mortgage_state = 'switched') AS total_switched
FROM books JOIN starts USING (published, mortgage_id) LEFT JOIN reached USING (published, mortgage_id)
GROUP BY published, cohort_month
