WITH readings AS (
    SELECT *, CASE rule_set WHEN 'raw' THEN raw_alias WHEN 'report' THEN lower(event_alias) ELSE event_alias END AS kind
    FROM (SELECT *, unnest(['models', 'report', 'signals', 'raw']) AS rule_set FROM event_log)
    WHERE event_date IS NOT NULL
),
starts AS (
    SELECT rule_set, mortgage_id, date_trunc('month', min(event_date))::DATE AS cohort_month
    FROM readings SEMI JOIN book USING (mortgage_id) WHERE kind = 'email_sent' GROUP BY ALL
),
judged AS (
    SELECT starts.*, kind, date_diff('month', cohort_month, event_date) BETWEEN 0 AND 2 AS inside,
           CASE WHEN rule_set = 'report' THEN kind <> 'email_sent'
                WHEN kind = 'intent' THEN rule_set <> 'signals'
                ELSE kind IN (SELECT stage FROM stages WHERE stage_number > 1) END AS counts
    FROM starts LEFT JOIN pairs USING (mortgage_id) LEFT JOIN readings USING (rule_set, consumer_id)
)
SELECT rule_set, cohort_month, count(DISTINCT mortgage_id) AS total_mortgages,
       count(DISTINCT mortgage_id) FILTER (inside AND counts) AS engaged,
       count(DISTINCT mortgage_id) FILTER (kind = 'intent' AND (inside OR rule_set = 'signals')) AS with_intent
FROM judged
GROUP BY ALL
