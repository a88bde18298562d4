SELECT mortgage_id, days_to_intent, days_to_close,
       ((days_to_intent <= days_to_close) IS TRUE)::INT AS intent_before_close
FROM cohort
