SELECT event_id, consumer_id, mortgage_id, event_date, event_alias,
       CASE WHEN stage_number = 1 THEN 'communication' WHEN stage_number > 1 THEN 'engagement' ELSE 'unknown' END
           AS event_category,
       (event_alias <> 'email_sent' AND mortgage_id IS NULL) IS TRUE AS dq_engagement_no_mortgage
FROM event_rows
