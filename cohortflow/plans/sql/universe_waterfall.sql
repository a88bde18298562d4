WITH sizes AS (
    SELECT [count(*), count(consumer_id), count(acted), count(first_email_date), count(first_intent_date),
            count(*) FILTER (did_switch)] AS counts
    FROM whole_book
    LEFT JOIN primary_holders USING (mortgage_id)
    LEFT JOIN (SELECT DISTINCT consumer_id, true AS acted FROM event_log) USING (consumer_id)
)
SELECT unnest([1, 2, 3, 4, 5, 6]) AS sort_position,
       unnest(['All mortgages', 'Has a consumer (in applicants)', 'Has at least one event (via consumer)',
               'Has first email_sent (cohort)', 'Showed intent', 'Switched']) AS universe,
       unnest(counts) AS mortgage_count,
       round_even(1000 * unnest(counts) / nullif(counts[1], 0), 0) / 10 AS pct_of_total
FROM sizes
