SELECT * FROM skus
