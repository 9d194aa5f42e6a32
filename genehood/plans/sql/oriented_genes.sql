SELECT * FROM oriented
