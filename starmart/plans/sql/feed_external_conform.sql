SELECT * FROM external
