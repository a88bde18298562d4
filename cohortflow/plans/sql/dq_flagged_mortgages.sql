SELECT *
FROM (
    SELECT * EXCLUDE (mortgage_type),
           (mortgage_state = 'open' AND closed_date IS NOT NULL) IS TRUE AS open_with_closed_date,
           NOT EXISTS (FROM bridge WHERE bridge.mortgage_id = book.mortgage_id) AS no_applicant,
           (closed_date < expiry_date) IS TRUE AS closed_before_expiry
    FROM book
)
WHERE open_with_closed_date OR no_applicant OR closed_before_expiry
