-- The terms that the other statements use, each stated as directly as SQL allows.
WITH
stages (stage_number, stage, stage_label) AS (
    VALUES (0, 'no_engagement', 'No engagement'),
           (1, 'email_sent', 'Email sent'),
           (2, 'email_clicked', 'Clicked email'),
           (3, 'logged_in', 'Logged in'),
           (4, 'subtopic_read', 'Read content'),
           (5, 'start_review', 'Started review'),
           (6, 'intent', 'Showed intent')
),
book AS (
    SELECT mortgage_id, firm_alias AS lender, mortgage_type, mortgage_state,
           mortgage_expiry_date AS expiry_date, mortgage_closed_date AS closed_date
    FROM mortgages
),
bridge AS (
    SELECT applicant_id, applicant_mortgage_id AS mortgage_id, applicant_consumer_id AS consumer_id FROM applicants
),
pairs AS (
    SELECT DISTINCT mortgage_id, consumer_id FROM bridge WHERE mortgage_id IS NOT NULL AND consumer_id IS NOT NULL
),
-- Every row of the log. Engagement is stage_number > 1.
event_rows AS (
    SELECT event_id, event_consumer_id AS consumer_id, event_mortgage_id AS mortgage_id,
           event_alias AS raw_alias, replace(event_alias, '-', '_') AS event_alias, stage_number,
           event_created_date AS event_time, event_created_date::DATE AS event_date
    FROM consumer_events
    LEFT JOIN stages ON stage = replace(event_alias, '-', '_') AND stage_number > 0
),
event_log AS (SELECT DISTINCT * FROM event_rows),
-- The dated events of each mortgage's holders.
held_events AS (
    SELECT pairs.mortgage_id, event_log.* EXCLUDE (mortgage_id)
    FROM pairs JOIN event_log USING (consumer_id)
    WHERE event_date IS NOT NULL
),
first_emails AS (
    SELECT mortgage_id, min(event_time) AS first_email_time, min(event_date) AS first_email_date,
           date_trunc('month', min(event_date))::DATE AS cohort_month
    FROM event_log
    WHERE stage_number = 1 AND mortgage_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY mortgage_id
),
first_intents AS (
    SELECT mortgage_id, min(event_date) AS first_intent_date FROM held_events WHERE stage_number = 6 GROUP BY ALL
),
numbered_events AS (
    SELECT *, date_diff('month', cohort_month, event_date) + 1 AS month_number,
           event_date - first_email_date AS day_number
    FROM held_events JOIN first_emails USING (mortgage_id)
),
-- For months 1 to 3: the stages seen, the months with engagement, and those with engagement short of intent.
windows AS (
    SELECT mortgage_id, list(stage_number) AS seen,
           list(month_number) FILTER (stage_number > 1) AS active,
           list(month_number) FILTER (stage_number BETWEEN 2 AND 5) AS early
    FROM numbered_events
    WHERE month_number BETWEEN 1 AND 3 AND stage_number IS NOT NULL
    GROUP BY mortgage_id
),
whole_book AS (
    SELECT book.*, first_email_time, first_email_date, cohort_month, first_intent_date,
           coalesce(seen, []) AS seen, coalesce(active, []) AS active, coalesce(early, []) AS early,
           first_email_date IS NOT NULL AS was_emailed,
           first_intent_date IS NOT NULL AS ever_intent,
           mortgage_state IS NOT DISTINCT FROM 'switched' AS did_switch,
           (first_intent_date - first_email_date)::INT AS days_to_intent,
           (closed_date - first_email_date)::INT AS days_to_close
    FROM book
    LEFT JOIN first_emails USING (mortgage_id)
    LEFT JOIN first_intents USING (mortgage_id)
    LEFT JOIN windows USING (mortgage_id)
),
cohort AS (SELECT * FROM whole_book WHERE was_emailed),
primary_holders AS (
    SELECT mortgage_id, consumer_id FROM bridge
    WHERE mortgage_id IS NOT NULL AND consumer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mortgage_id ORDER BY applicant_id) = 1
),
-- The tables after all later extracts.
latest_mortgages AS (
    SELECT * FROM (FROM mortgages UNION ALL BY NAME FROM mortgage_updates)
    QUALIFY row_number() OVER (PARTITION BY mortgage_id ORDER BY extract_date DESC NULLS LAST) = 1
),
standing_applicants AS (
    SELECT * FROM (FROM applicants UNION ALL BY NAME FROM applicant_updates)
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY extract_date DESC NULLS LAST) = 1
        AND is_removed IS NOT TRUE
),
kept_events AS (
    SELECT * FROM (FROM consumer_events UNION ALL BY NAME FROM event_updates)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY extract_date NULLS FIRST) = 1
),
kept_first_emails AS (
    SELECT event_mortgage_id AS mortgage_id, min(event_created_date)::DATE AS sent_on
    FROM kept_events
    WHERE event_alias IN ('email_sent', 'email-sent') AND event_created_date IS NOT NULL
    GROUP BY ALL
)
