SELECT mortgage_id, first_email_date AS old_first_email_date, sent_on AS new_first_email_date,
       cohort_month AS old_cohort_month, date_trunc('month', sent_on)::DATE AS new_cohort_month,
       if(was_emailed, if(sent_on < cohort_month, 'moved', 'earlier_in_month'), 'added') AS change_kind
FROM whole_book JOIN kept_first_emails USING (mortgage_id)
WHERE sent_on IS DISTINCT FROM first_email_date
