SELECT * FROM hits
