SELECT *
FROM rolling
