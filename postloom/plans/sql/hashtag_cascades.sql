SELECT * FROM cascades
