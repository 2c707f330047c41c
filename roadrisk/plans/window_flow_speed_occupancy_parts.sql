SELECT * FROM parts
