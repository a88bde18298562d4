SELECT * FROM first_intents
