WITH both_sources AS (
    SELECT true AS trains, * FROM rentals_train WHERE count > 0
    UNION ALL BY NAME
    SELECT false AS trains, * FROM rentals_test
), features AS (
    SELECT
        trains,
        row_id,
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
    FROM both_sources
), means AS (
    SELECT avg(COLUMNS(* EXCLUDE (trains, row_id))) FROM features WHERE trains
), scales AS (
    SELECT coalesce(nullif(stddev_samp(COLUMNS(* EXCLUDE (trains, row_id))), 0), 1)
    FROM features
    WHERE trains
)
SELECT
    row_id,
    (temp - (SELECT temp FROM means))
        / (SELECT temp FROM scales) AS temp,
    (atemp - (SELECT atemp FROM means))
        / (SELECT atemp FROM scales) AS atemp,
    (humidity - (SELECT humidity FROM means))
        / (SELECT humidity FROM scales) AS humidity,
    (windspeed - (SELECT windspeed FROM means))
        / (SELECT windspeed FROM scales) AS windspeed,
    (hour - (SELECT hour FROM means))
        / (SELECT hour FROM scales) AS hour,
    (season_Summer - (SELECT season_Summer FROM means))
        / (SELECT season_Summer FROM scales) AS season_Summer,
    (season_Fall - (SELECT season_Fall FROM means))
        / (SELECT season_Fall FROM scales) AS season_Fall,
    (season_Winter - (SELECT season_Winter FROM means))
        / (SELECT season_Winter FROM scales) AS season_Winter,
    (holiday_Yes - (SELECT holiday_Yes FROM means))
        / (SELECT holiday_Yes FROM scales) AS holiday_Yes,
    (workingday_Yes - (SELECT workingday_Yes FROM means))
        / (SELECT workingday_Yes FROM scales) AS workingday_Yes,
    (weather_Mist - (SELECT weather_Mist FROM means))
        / (SELECT weather_Mist FROM scales) AS weather_Mist,
    (weather_Rain - (SELECT weather_Rain FROM means))
        / (SELECT weather_Rain FROM scales) AS weather_Rain
FROM features
WHERE NOT trains
