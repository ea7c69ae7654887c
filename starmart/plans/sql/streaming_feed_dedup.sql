SELECT DISTINCT * FROM wide
