SELECT book.*, first_email_date, cohort_month FROM book LEFT JOIN first_emails USING (mortgage_id)
