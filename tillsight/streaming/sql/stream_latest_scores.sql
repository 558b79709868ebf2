SELECT *
FROM newest_scores
