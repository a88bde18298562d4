WITH RECURSIVE timely AS MATERIALIZED (
    SELECT mortgage_id, stage_number, event_time FROM numbered_events WHERE month_number BETWEEN 1 AND 3
),
walk (mortgage_id, first_email_time, ordered_stage, reached_at) AS (
    SELECT mortgage_id, first_email_time, 1, first_email_time FROM cohort
    UNION ALL
    SELECT mortgage_id, first_email_time, stage_number, min(event_time)
    FROM walk JOIN timely USING (mortgage_id)
    WHERE stage_number = ordered_stage + 1 AND event_time >= reached_at
    GROUP BY ALL
)
SELECT * FROM walk QUALIFY ordered_stage = max(ordered_stage) OVER (PARTITION BY mortgage_id)
