WITH missing AS (
    SELECT mortgage_id, count(*) AS applicant_rows, count(DISTINCT consumer_id) AS consumer_count
    FROM bridge ANTI JOIN book USING (mortgage_id) WHERE mortgage_id IS NOT NULL GROUP BY ALL
),
waiting AS (
    SELECT pairs.mortgage_id, count(*) AS events
    FROM pairs JOIN event_log USING (consumer_id) WHERE stage_number > 1 GROUP BY ALL
),
supplied AS (FROM mortgage_updates QUALIFY row_number() OVER (PARTITION BY mortgage_id ORDER BY extract_date) = 1)
SELECT missing.*, coalesce(events, 0) AS engagement_events, extract_date AS supplied_on, firm_alias AS lender
FROM missing LEFT JOIN waiting USING (mortgage_id) LEFT JOIN supplied USING (mortgage_id)
