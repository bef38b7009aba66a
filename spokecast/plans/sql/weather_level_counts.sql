SELECT coalesce(weather::VARCHAR, 'NA') AS level, count(*) AS n
FROM rentals_train
GROUP BY weather
