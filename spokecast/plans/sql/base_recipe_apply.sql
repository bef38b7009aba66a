WITH both_sources AS (
    SELECT 'train' AS source, * FROM rentals_train
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM rentals_test
)
SELECT
    source,
    row_id,
    CASE season
        WHEN 1 THEN 'Spring' WHEN 2 THEN 'Summer' WHEN 3 THEN 'Fall' WHEN 4 THEN 'Winter'
    END AS season,
    CASE holiday WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS holiday,
    CASE workingday WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS workingday,
    CASE weather
        WHEN 1 THEN 'Sunny' WHEN 2 THEN 'Mist' WHEN 3 THEN 'Rain' WHEN 4 THEN 'Rain'
    END AS weather,
    CASE WHEN isfinite(temp) THEN temp END AS temp,
    CASE WHEN isfinite(atemp) THEN atemp END AS atemp,
    CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
    CASE WHEN isfinite(windspeed) THEN windspeed END AS windspeed,
    hour(datetime)::INT AS hour,
    count
FROM both_sources
