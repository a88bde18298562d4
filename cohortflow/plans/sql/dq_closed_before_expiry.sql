SELECT * EXCLUDE (mortgage_type) FROM book WHERE closed_date < expiry_date
