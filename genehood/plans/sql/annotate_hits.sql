SELECT * FROM annotated
