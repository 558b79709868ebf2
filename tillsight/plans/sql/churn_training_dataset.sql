SELECT *
FROM training
