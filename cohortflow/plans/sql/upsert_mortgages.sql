SELECT * RENAME (extract_date AS last_extract_date) FROM latest_mortgages
