WITH features AS (
    SELECT
        CASE WHEN isfinite(temp) THEN temp END AS temp,
        CASE WHEN isfinite(atemp) THEN atemp END AS atemp,
        CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
        CASE WHEN isfinite(windspeed) THEN windspeed END AS windspeed,
        hour(datetime)::DOUBLE AS hour,
        CASE WHEN season BETWEEN 1 AND 4 THEN (season = 2)::DOUBLE END AS season_Summer,
        CASE WHEN season BETWEEN 1 AND 4 THEN (season = 3)::DOUBLE END AS season_Fall,
        CASE WHEN season BETWEEN 1 AND 4 THEN (season = 4)::DOUBLE END AS season_Winter,
        CASE WHEN holiday BETWEEN 0 AND 1 THEN (holiday = 1)::DOUBLE END AS holiday_Yes,
        CASE WHEN workingday BETWEEN 0 AND 1 THEN (workingday = 1)::DOUBLE END AS workingday_Yes,
        CASE WHEN weather BETWEEN 1 AND 4 THEN (weather = 2)::DOUBLE END AS weather_Mist,
        CASE WHEN weather BETWEEN 1 AND 4 THEN (weather >= 3)::DOUBLE END AS weather_Rain
    FROM rentals_train
    WHERE count > 0
)
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd
FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
