SELECT mortgage_id, first_email_date, cohort_month FROM first_emails
