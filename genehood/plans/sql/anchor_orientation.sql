SELECT * FROM orientation
