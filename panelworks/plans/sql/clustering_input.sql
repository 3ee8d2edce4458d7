SELECT * FROM points
