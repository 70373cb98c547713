SELECT * EXCLUDE (token) FROM tokens JOIN listed ON token = word
