WITH ranked AS (
    SELECT coalesce(list_max(seen), was_emailed::INT) AS own_stage, mortgage_state
    FROM whole_book WHERE mortgage_state IS NOT NULL
)
SELECT stage_number AS funnel_stage_reached, stage_label AS funnel_stage_label, mortgage_state,
       count(*) FILTER (own_stage = stage_number) AS mortgage_count,
       100 * mortgage_count / sum(mortgage_count) OVER (PARTITION BY stage_number) AS pct_of_stage
FROM (SELECT *, unnest((SELECT list(DISTINCT own_stage) FROM ranked)) AS stage_number FROM ranked)
JOIN stages USING (stage_number)
GROUP BY stage_number, stage_label, mortgage_state
