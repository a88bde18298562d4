WITH people AS (
    SELECT consumer_id, min(event_time) FILTER (stage_number = 5) AS reviewed,
           max(event_time) FILTER (stage_number = 6) AS declared
    FROM event_log WHERE stage_number > 1 AND consumer_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT CASE WHEN reviewed IS NULL THEN if(declared IS NULL, 'neither', 'intent_only')
            WHEN declared IS NULL THEN 'review_only'
            ELSE if(declared < reviewed, 'intent_before_review', 'review_then_intent') END AS journey,
       count(DISTINCT consumer_id) AS consumer_count,
       count(DISTINCT consumer_id) FILTER (did_switch IS NOT NULL) AS linked_consumers,
       count(DISTINCT consumer_id) FILTER (did_switch) AS switchers,
       100 * switchers / nullif(linked_consumers, 0) AS switch_rate
FROM people LEFT JOIN pairs USING (consumer_id) LEFT JOIN whole_book USING (mortgage_id)
GROUP BY journey
