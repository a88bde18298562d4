SELECT *, (mortgage_state = 'open' AND closed_date IS NOT NULL) IS TRUE AS dq_open_with_closed_date FROM book
