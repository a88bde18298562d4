SELECT * EXCLUDE (mortgage_type) FROM book ANTI JOIN bridge USING (mortgage_id)
