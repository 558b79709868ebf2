SELECT *
FROM outcomes
