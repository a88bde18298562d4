SELECT count(*) AS total_mortgages, count(first_email_date) AS emailed_mortgages,
       count(first_intent_date) AS intent_mortgages, count(*) FILTER (did_switch) AS switched_mortgages,
       100 * sum(did_switch::INT) FILTER (ever_intent) / count(*) FILTER (ever_intent) AS switch_rate_intent,
       100 * sum(did_switch::INT) FILTER (NOT ever_intent) / count(*) FILTER (NOT ever_intent) AS switch_rate_no_intent,
       median(days_to_intent::DOUBLE) AS median_days_to_intent
FROM whole_book
