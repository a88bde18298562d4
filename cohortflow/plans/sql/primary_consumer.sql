SELECT * FROM primary_holders
