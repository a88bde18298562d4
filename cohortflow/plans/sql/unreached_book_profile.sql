SELECT lender, mortgage_type, year(expiry_date)::INT AS expiry_year, count(*) AS total_mortgages,
       count(*) FILTER (was_emailed) AS emailed,
       count(*) FILTER (NOT was_emailed AND consumer_id IS NOT NULL) AS unreached_with_consumer,
       count(*) FILTER (NOT was_emailed AND consumer_id IS NULL) AS unreached_no_consumer,
       100 * sum(was_emailed::INT) / count(*) AS reach_rate
FROM whole_book LEFT JOIN primary_holders USING (mortgage_id)
GROUP BY ALL
