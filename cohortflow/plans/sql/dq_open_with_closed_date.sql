SELECT * EXCLUDE (mortgage_type) FROM book WHERE mortgage_state = 'open' AND closed_date IS NOT NULL
