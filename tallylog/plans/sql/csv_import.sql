SELECT * FROM imported
