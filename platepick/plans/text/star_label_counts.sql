SELECT
    stars, rating AS label, if(stars >= 3, 'good', 'bad') AS polarity, count(*) AS reviews,
    count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings
GROUP BY stars, rating
