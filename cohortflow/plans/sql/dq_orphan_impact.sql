WITH orphans AS (FROM bridge ANTI JOIN book USING (mortgage_id) WHERE mortgage_id IS NOT NULL),
sound AS (FROM bridge SEMI JOIN book USING (mortgage_id))
SELECT (SELECT count(*) FROM bridge) AS total_applicants, (SELECT count(*) FROM orphans) AS orphan_applicants,
       100 * (SELECT count(*) FROM orphans) / (SELECT nullif(count(*), 0) FROM bridge) AS orphan_pct,
       count(DISTINCT consumer_id) AS lost_consumers, count(*) AS lost_events
FROM event_log SEMI JOIN orphans USING (consumer_id) ANTI JOIN sound USING (consumer_id)
WHERE stage_number > 1
