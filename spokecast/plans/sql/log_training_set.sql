SELECT
    row_id,
    datetime,
    season,
    holiday,
    workingday,
    weather,
    CASE WHEN isfinite(temp) THEN temp END AS temp,
    CASE WHEN isfinite(atemp) THEN atemp END AS atemp,
    CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
    CASE WHEN isfinite(windspeed) THEN windspeed END AS windspeed,
    ln(count) AS log_count
FROM rentals_train
WHERE count > 0
